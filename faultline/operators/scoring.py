"""Nearest-centre assignment and squared distances on long-form vectors.

A document and a centre are sparse (key, weight) lists. Joining them on every
common key would form nearly all pairs, because a few words are in almost all
failures. Only keys that few centres hold are therefore joined on. For the
frequent keys, documents that agree on all of them are one group, and so are
centres; there are far fewer groups than documents, and all of them are compared
with one another, block by block in arrays. A pair that shares no rare key has the distance

    |d - c|^2 = |d_frequent - c_frequent|^2 + |d_rare|^2 + |c_rare|^2

so for each group of centres only the one with the smallest rare part can be
nearest. Joins of documents, centres and groups are merge joins, as each side
grows with the stored texts. Results are exact; the nearest centre is that of the smallest distance
rounded to ``decimals`` places, ties going to the lower cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.session import write_parallelism

#: Keys that more centres hold than this are compared by groups first.
RARE_CENTRES = 16
#: Groups of documents, and of centres, in one block at most, or about that.
DOCS_TOGETHER, CENTRES_TOGETHER = 20_000, 100_000


def centre_vectors(weights: DataFrame, chosen: DataFrame, key: str) -> DataFrame:
    """Centres taken from documents: (cluster, key, weight) for each chosen
    (doc, cluster)."""
    return weights.join(chosen.hint("merge"), "doc").select("cluster", key, "weight")


def first_by_md5(docs: DataFrame, k: int) -> DataFrame:
    """The ``k`` distinct texts first in ascending hex MD5, numbered from 0 as
    (doc, cluster). ``doc`` is already the hex MD5, so this is a bounded
    top-k followed by numbering k rows."""
    top = docs.select("doc").orderBy("doc").limit(k)
    return top.select("doc", (F.row_number().over(Window.orderBy("doc")) - 1).cast("int").alias("cluster"))


def nearest_centres(weights: DataFrame, centres: DataFrame, key: str, decimals: int = 6,
                    docs: DataFrame | None = None, clusters: DataFrame | None = None) -> DataFrame:
    """(doc, cluster, square_distance, rounded_distance) of each document's
    nearest centre. ``weights`` is (doc, key, weight); ``centres`` is
    (cluster, key, weight). ``docs`` and ``clusters`` name all documents and
    centres, including those without any term, which lie at the origin."""
    entry = F.struct(F.col(key).alias("k"), F.col("weight").alias("w"))

    def vectors(rows: DataFrame, owner: str, every: DataFrame | None) -> DataFrame:
        full = rows.where("weight <> 0").groupBy(owner).agg(F.array_sort(F.collect_list(entry)).alias("v"))
        none = F.array().cast(full.schema["v"].dataType)
        return (rows if every is None else every).select(owner).distinct().join(full.hint("merge"), owner, "left").withColumn("v", F.coalesce("v", none)).checkpoint()

    points = vectors(centres, "cluster", clusters).withColumn("rest", F.lit(0.0))
    if points.isEmpty():
        raise ValueError("no centres to assign to")
    found = _nearby(vectors(weights, "doc", docs), points, RARE_CENTRES, 10.0 ** -decimals)
    best = found.groupBy("doc").agg(F.min(F.struct(F.round("distance", decimals).alias("r"), F.col("cluster").alias("c"), F.col("distance").alias("d"))).alias("b"))
    return best.select("doc", F.col("b.c").alias("cluster"), F.col("b.d").alias("square_distance"), F.col("b.r").alias("rounded_distance"))


def _sharing(docs: DataFrame, centres: DataFrame, keys: DataFrame) -> DataFrame:
    """Pairs of a document and a centre that share one of ``keys``. There are
    far more of them than entries, so the entries are dealt to all tasks."""
    tasks = write_parallelism(docs.sparkSession)
    held = centres.select("cluster", F.explode("v.k").alias("k")).join(keys.hint("merge"), "k")
    entries = docs.select("doc", F.explode("v.k").alias("k")).repartition(tasks, "k")
    return entries.join(held.hint("merge"), "k").select("doc", "cluster").distinct()


def _nearby(docs: DataFrame, centres: DataFrame, limit: int, unit: float) -> DataFrame:
    """(doc, cluster, distance) of the nearest centre of each document and of
    those less than ``unit`` farther, by vectors ``v`` (sorted entries k, w). A
    centre's ``rest`` is added to its distances.

    Terms that at most ``limit`` centres hold are joined on. What the others
    can add is the same for all documents, and all centres, that agree on
    them, so these are compared once for each such group.
    """
    holders = centres.select(F.explode("v.k").alias("k")).groupBy("k").count()
    rare, common = holders.where(F.col("count") <= limit), holders.where(F.col("count") > limit).select("k", F.lit(True).alias("common"))
    pairs = _sharing(docs, centres, rare)
    gap = F.map_zip_with(F.map_from_entries("v"), F.map_from_entries("c"),
                         lambda _, a, b: (F.coalesce(a, F.lit(0.0)) - F.coalesce(b, F.lit(0.0))) ** 2)
    distance = F.aggregate(F.map_values(gap), F.lit(0.0), lambda total, x: total + x)
    near = pairs.join(docs.hint("merge"), "doc").join(centres.withColumnRenamed("v", "c").hint("merge"), "cluster").select(
        "doc", "cluster", (distance + F.col("rest")).alias("distance"))

    def without_rare(rows: DataFrame, *owner: str) -> DataFrame:
        """The common entries of each vector, a name for them, and the rest as ``own``."""
        terms = rows.select(*owner, F.explode_outer("v").alias("t")).select(*owner, "t.k", "t.w").join(common, "k", "left")
        parts = terms.groupBy(*owner).agg(
            F.array_sort(F.collect_list(F.when(F.col("common"), F.struct("k", "w")))).alias("v"),
            F.coalesce(F.sum(F.when(F.col("common").isNull(), F.col("w") ** 2)), F.lit(0.0)).alias("own"))
        return parts.withColumn("group", F.md5(F.to_json("v")))

    parted = without_rare(docs, "doc").checkpoint()
    alike = without_rare(centres, "cluster", "rest").select("cluster", "group", "v", (F.col("rest") + F.col("own")).alias("rest"))
    least = alike.groupBy("group").agg(F.min("rest").alias("least"))
    # Of centres as far as one another, the first one stands for all.
    alike = (alike.join(least.hint("merge"), "group").where(F.col("rest") <= F.col("least") + unit)
             .groupBy("group", "v", F.round("rest", 10)).agg(F.min(F.struct("cluster", "rest")).alias("c"))
             .select("c.cluster", "v", "c.rest").checkpoint())
    if common.isEmpty():
        groups = alike.select(F.md5(F.to_json("v")).alias("doc"), "cluster", F.col("rest").alias("distance"))  # all are one group
    else:
        groups = _compared(parted.groupBy(F.col("group").alias("doc")).agg(F.first("v").alias("v")).checkpoint(), alike, unit)
    far = parted.join(groups.withColumnRenamed("doc", "group").hint("merge"), "group").select("doc", "cluster", (F.col("distance") + F.col("own")).alias("distance"))
    return _least(near.unionByName(far), unit)


def _least(found: DataFrame, unit: float) -> DataFrame:
    """Rows less than ``unit`` farther than the nearest of their document."""
    both = found.withColumn("least", F.min("distance").over(Window.partitionBy("doc")))
    return both.where(F.col("distance") <= F.col("least") + unit).drop("least")


def _compared(docs: DataFrame, centres: DataFrame, unit: float) -> DataFrame:
    """What :func:`_nearby` returns, from every document and every centre. Each
    task takes a block of both, so its memory does not grow with the tables."""
    n_docs, n_centres = docs.count(), centres.count()
    rows = max(-(-n_docs // DOCS_TOGETHER), min(write_parallelism(docs.sparkSession), -(-n_docs // 500)), 1)
    columns = max(-(-n_centres // CENTRES_TOGETHER), 1)

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = docs.select("doc", "v", F.pmod(F.xxhash64("doc"), F.lit(rows)).cast("int").alias("row"), every(columns).alias("column"))
    right = centres.select("cluster", "v", "rest", F.pmod(F.xxhash64("cluster"), F.lit(columns)).cast("int").alias("column"), every(rows).alias("row"))

    def compare(some: pa.Table, others: pa.Table) -> pa.Table:
        return _nearest_in_block(some, others, unit)

    found = left.groupBy("row", "column").cogroup(right.groupBy("row", "column")).applyInArrow(
        compare, "doc string, cluster int, distance double")
    return _least(found, unit)


def _entries(vectors: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Keys and weights of all vectors, and where each vector starts and ends."""
    sizes = vectors.combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    flat = vectors.combine_chunks().flatten()
    return flat.field("k"), flat.field("w").to_numpy(zero_copy_only=False), np.append(0, np.cumsum(sizes))


def _nearest_in_block(docs: pa.Table, centres: pa.Table, unit: float) -> pa.Table:
    """Nearest centres of one block. Dot products over the centres that hold a
    key find them; their distances are then summed up term by term."""
    out = {"doc": [], "cluster": [], "distance": []}
    if docs.num_rows and centres.num_rows:
        (doc_keys, doc_weights, doc_at), (keys, weights, at) = _entries(docs["v"]), _entries(centres["v"])
        numbers = pa.concat_arrays([keys, doc_keys]).dictionary_encode().indices.to_numpy()
        numbers, doc_numbers = numbers[:len(keys)], numbers[len(keys):]
        owners = np.repeat(np.arange(centres.num_rows), np.diff(at))
        order = np.argsort(numbers, kind="stable")
        holders, held = owners[order], 2 * weights[order]
        first = np.searchsorted(numbers[order], np.arange(max(numbers.max(initial=-1), doc_numbers.max(initial=-1)) + 2))
        rest, clusters = centres["rest"].to_numpy(), centres["cluster"].to_numpy()
        norms = rest + np.bincount(owners, weights ** 2, centres.num_rows)
        for i, doc in enumerate(docs["doc"].to_pylist()):
            mine, values = doc_numbers[doc_at[i]:doc_at[i + 1]], doc_weights[doc_at[i]:doc_at[i + 1]]
            gaps = norms.copy()
            for key, value in zip(mine, values, strict=True):
                part = slice(first[key], first[key + 1])
                gaps[holders[part]] -= value * held[part]
            for c in np.flatnonzero(gaps <= gaps.min() + unit + 1e-12 * (norms.max() + values @ values)):
                theirs = dict(zip(numbers[at[c]:at[c + 1]].tolist(), weights[at[c]:at[c + 1]].tolist(), strict=True))
                distance = sum((v - theirs.pop(k, 0.0)) ** 2 for k, v in zip(mine.tolist(), values.tolist(), strict=True))
                out["doc"].append(doc)
                out["cluster"].append(clusters[c])
                out["distance"].append(distance + sum(w ** 2 for w in theirs.values()) + rest[c])
    return pa.table(out, pa.schema([("doc", pa.string()), ("cluster", pa.int32()), ("distance", pa.float64())]))


def cluster_means(weights: DataFrame, docs: DataFrame, assignment: DataFrame, key: str) -> DataFrame:
    """Centres as the copy-weighted mean of their members: (cluster, key, weight)."""
    member_docs = assignment.select("doc", "cluster").join(docs.select("doc", "copies"), "doc")
    members = member_docs.groupBy("cluster").agg(F.sum("copies").alias("members"))
    sums = (weights.select("doc", key, "weight").join(member_docs, "doc")
            .groupBy("cluster", key).agg(F.sum(F.col("copies") * F.col("weight")).alias("s")))
    return (sums.join(F.broadcast(members), "cluster")
            .select("cluster", key, (F.col("s") / F.col("members")).alias("weight")))


def with_texts(summary: DataFrame) -> DataFrame:
    """Add display text, analysis text and ``doc`` (hex MD5 of the analysis text)."""
    from faultline.functions.text import analysis_text, display_text

    return (summary.withColumn("display_text", display_text())
            .withColumn("analysis_text", analysis_text())
            .withColumn("doc", F.md5(F.col("analysis_text"))))


def score_exact(rows: DataFrame, k: int, decimals: int = 6) -> DataFrame:
    """Score rows against supplied centres on exact-term TF-IDF.

    ``rows`` need an ``analysis_text``; every row is one document (repeats
    count). Centres are the vectors of the ``k`` distinct texts first in
    ascending hex MD5, numbered from 0. Adds ``doc``, ``cluster``,
    ``raw_distance`` (unrounded) and ``square_distance`` (rounded to
    ``decimals`` places).
    """
    from faultline.operators import features as feat

    rows = rows.withColumn("doc", F.md5(F.col("analysis_text")))
    docs = feat.documents(rows).persist()
    tf = feat.exact_term_frequencies(docs)
    weights = feat.tf_idf(tf, docs, "term").persist()
    chosen = first_by_md5(docs, k)
    centres = centre_vectors(weights, chosen, "term")
    # One row per distinct text: materialise it and release the cached vectors.
    best = nearest_centres(weights, centres, "term", decimals, docs, chosen).checkpoint(eager=True)
    docs.unpersist()
    weights.unpersist()
    return rows.join(best.hint("merge"), "doc").withColumnRenamed("square_distance", "raw_distance") \
        .withColumnRenamed("rounded_distance", "square_distance")


def own_centre_distance(weights: DataFrame, centres: DataFrame, assignment: DataFrame, key: str,
                        decimals: int = 6) -> DataFrame:
    """(doc, cluster, square_distance, rounded_distance) of each document to
    the centre it is assigned to. Only the document's own centre is joined,
    so the work is proportional to the documents' non-zero entries."""
    dweights = weights.where(F.col("weight") != 0).select("doc", key, F.col("weight").alias("d_w"))
    cen = centres.where(F.col("weight") != 0)
    cnorm = cen.groupBy("cluster").agg(F.sum(F.col("weight") ** 2).alias("c_norm2"))
    per_doc = assignment.select("doc", "cluster")
    # Document side: its own entries against its centre's entry at the same key (0 when absent).
    d_side = (dweights.join(per_doc, "doc")
              .join(cen.withColumnRenamed("weight", "c_w"), ["cluster", key], "left")
              .groupBy("doc", "cluster")
              .agg(F.sum((F.col("d_w") - F.coalesce(F.col("c_w"), F.lit(0.0))) ** 2).alias("diff"),
                   F.sum(F.col("c_w") ** 2).alias("shared_c")))
    out = (per_doc.join(d_side, ["doc", "cluster"], "left").join(F.broadcast(cnorm), "cluster", "left")
           .select("doc", "cluster",
                   (F.coalesce(F.col("diff"), F.lit(0.0))
                    + F.greatest(F.coalesce(F.col("c_norm2"), F.lit(0.0)) - F.coalesce(F.col("shared_c"), F.lit(0.0)),
                                 F.lit(0.0))).alias("square_distance")))
    return out.withColumn("rounded_distance", F.round("square_distance", decimals))
