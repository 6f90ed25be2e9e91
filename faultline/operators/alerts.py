"""Alert items and digests.

An alert lists every frequent failure, then one representative per cluster
of rare failures. The item table stays a distributed DataFrame; only the
digest body, which is one message by nature, is assembled into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PREAMBLE = "faultline triage\rThis alert has {n} items.\rFrequent failures by batch, then one typical rare failure of each kind."


def preamble(n) -> "F.Column":
    """Three lines separated by carriage returns that state the item count."""
    head, tail = PREAMBLE.split("{n}")
    return F.concat(F.lit(head), F.col(n).cast("string") if isinstance(n, str) else n.cast("string"), F.lit(tail))


#: Numbered items that are joined together before the whole body is.
ITEMS_TOGETHER = 1000
#: What orders the items of an alert: section, batch or cluster, then text.
ITEM_ORDER = ("part", "place", "text")


def ordered_items(frequent: DataFrame, representatives: DataFrame | None) -> DataFrame:
    """Frequent rows and then representatives with the columns that order them.

    ``frequent`` has batch_id and display_text; ``representatives`` has
    cluster and display_text. Nothing is de-duplicated across the sections.
    """
    def section(rows: DataFrame, part: int, place: str, name: str) -> DataFrame:
        return rows.select(F.lit(part).alias("part"), F.col(place).cast("bigint").alias("place"),
                           F.col("display_text").alias("text"), F.lit(name).alias("section"))

    items = section(frequent, 0, "batch_id", "frequent")
    if representatives is not None:
        items = items.unionByName(section(representatives, 1, "cluster", "representative"))
    return items


def alert_items(frequent: DataFrame, representatives: DataFrame | None) -> DataFrame:
    """The items of an alert numbered from 1 without gaps: (item_no, section, text).

    Numbers count within a batch or cluster and go on from the items of all
    earlier ones, so only one row for each of those is summed up in order.
    """
    items = ordered_items(frequent, representatives).checkpoint()
    group = ["part", "place"]
    sizes = items.groupBy(*group).agg(F.count("*").alias("n"))
    earlier = Window.orderBy(*group).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*group, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy(*group).orderBy("text"))
    return (items.withColumn("within", within).join(starts, group)
            .select((F.col("start") + F.col("within")).cast("bigint").alias("item_no"), "section", "text"))


def alert_digest(items: DataFrame, text: str = "text", order: tuple[str, ...] = ("item_no",)) -> DataFrame:
    """One row: n_items and the body, a preamble stating the count followed by
    ``\\r\\r[text]`` for each item in order. No items gives count 0 and the
    preamble alone.

    Items are put in order and joined in parts, by all columns of ``order`` but
    the last, or by blocks of a single number; the body joins the parts.
    """
    *keys, last = (F.col(c) for c in order)
    keys = keys or [F.floor(last / ITEMS_TOGETHER)]
    names = [f"_k{i}" for i in range(len(keys))]
    item = F.struct(last.alias("_o"), F.concat(F.lit("\r\r["), F.col(text), F.lit("]")).alias("_t"))
    parts = items.groupBy(*(k.alias(n) for k, n in zip(keys, names, strict=True))).agg(
        F.count("*").alias("_n"), F.array_join(F.array_sort(F.collect_list(item))["_t"], "").alias("_part"))
    whole = parts.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n_items"), F.array_sort(F.collect_list(F.struct(*names, "_part")))["_part"].alias("_parts"))
    return whole.select("n_items", F.concat(preamble(F.col("n_items")), F.array_join("_parts", "")).alias("body"))
