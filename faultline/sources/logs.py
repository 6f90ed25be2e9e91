"""Decoding feed records into log objects.

Each record value is UTF-8 JSON. An object gives one log object, a top-level
array gives one per element that is an object (its index is the position),
and anything else gives none. Values are parsed once into Spark's ``VARIANT``
type, and fields are read from it by exact, case-sensitive name: absent or
JSON null is NULL, a string keeps its exact text, and a number, boolean,
object or array gives its JSON text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.text import WHITESPACE_CLASS
from faultline.schema import LOG_FIELDS
from faultline.sources.feed import dedup_positions

# Kinds of a record payload.
NULL_VALUE, EMPTY, BLANK, CORRUPT, OBJECT, ARRAY = "null_value", "empty", "blank", "corrupt", "object", "array"

END_MARK = "end of the record"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _path(name: str) -> str:
    """Variant path of a top-level field, as it appears inside a SQL string literal."""
    if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        return "$." + name
    return '$["' + name.replace("\\", "\\\\").replace('"', '\\"').replace("'", "\\'") + '"]'


def classify(records: DataFrame) -> DataFrame:
    """Add ``text`` (value as UTF-8), ``parsed`` (VARIANT) and ``kind``.

    ``kind`` is one of null_value, empty, blank (only white space), object,
    array, or corrupt (anything else: truncated JSON, plain text, a bare
    scalar).
    """
    text = F.col("value").cast("string")
    # The parser ignores what follows a complete value. As the first of two elements, a text is complete only if the
    # second one is the end mark: what follows a value is an error, another element, or closes the array too early.
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]'))).cast("array<variant>")
    # Named once: the optimizer copies this into every later use of ``parsed``.
    complete = F.filter(F.array(whole), lambda values: (F.size(values) == 2) & (F.try_variant_get(F.get(values, F.lit(1)), "$", "string") == END_MARK))
    parsed = F.get(F.get(complete, F.lit(0)), F.lit(0))
    lead = F.regexp_extract(text, f"^{WHITESPACE_CLASS}*(.)", 1)
    kind = (
        F.when(F.col("value").isNull(), F.lit(NULL_VALUE))
        .when(F.length(text) == 0, F.lit(EMPTY))
        .when(text.rlike(f"^{WHITESPACE_CLASS}+$"), F.lit(BLANK))
        .when(parsed.isNull(), F.lit(CORRUPT))
        .when(lead == "{", F.lit(OBJECT))
        .when(lead == "[", F.lit(ARRAY))
        .otherwise(F.lit(CORRUPT))
    )
    return records.withColumn("text", text).withColumn("parsed", parsed).withColumn("kind", kind)


def _kind_sql(v: str) -> str:
    s = f"schema_of_variant({v})"
    return (f"CASE WHEN {v} IS NULL THEN NULL WHEN {s} LIKE 'OBJECT%' THEN 'object' "
            f"WHEN {s} LIKE 'ARRAY%' THEN 'array' WHEN {s} = 'STRING' THEN 'string' "
            f"WHEN {s} = 'BOOLEAN' THEN 'boolean' WHEN {s} = 'VOID' THEN 'null' ELSE 'number' END")


Field = str | tuple[str, str]


def _names(f: Field) -> tuple[str, str]:
    """(output name, JSON field name) of a field spec: a name or (alias, name)."""
    return (f, f) if isinstance(f, str) else f


def object_array(fields: Sequence[Field], keep_variant: bool = False, kind_fields: Sequence[str] = ()) -> Column:
    """Per classified record, ``array<struct<position, fields...>>`` of its
    log objects (the whole object at position 0, or each object element of a
    top-level array at its index). For each name in ``kind_fields`` a
    ``<name>__kind`` member holds the JSON kind of that field (NULL if absent)."""
    elements = (
        "CASE kind WHEN 'object' THEN array(parsed) "
        "WHEN 'array' THEN CAST(parsed AS array<variant>) END"
    )
    return F.expr(
        f"filter(transform({elements}, (e, i) -> named_struct("
        f"'is_object', schema_of_variant(e) LIKE 'OBJECT%', 'position', i"
        + "".join(f", '{a}', variant_get(e, '{_path(n)}', 'string')" for a, n in map(_names, fields))
        + "".join(f", '{a}__kind', {_kind_sql(f"variant_get(e, '{_path(n)}')")}" for a, n in map(_names, kind_fields))
        + (", 'obj', e" if keep_variant else "")
        + ")), o -> o.is_object)"
    )


def log_objects(
    records: DataFrame,
    fields: Sequence[Field] = LOG_FIELDS,
    *,
    dedup: bool = True,
    keep: Sequence[str] = ("topic", "partition", "offset", "timestamp"),
    keep_variant: bool = False,
    kind_fields: Sequence[Field] = (),
) -> DataFrame:
    """One row per log object with ``keep`` record columns, ``position`` and
    the named ``fields`` as strings (a field may be ``(alias, json_name)``).

    With ``dedup`` rows repeating a (topic, partition, offset) count once. The
    de-duplication runs on the parsed, projected objects, so the shuffle
    carries only the requested fields, not the raw payload.
    """
    keep = list(keep)
    for c in ("topic", "partition", "offset"):
        if dedup and c not in keep:
            keep.append(c)
    if dedup:
        records = spread_for_decoding(records)
    rec = classify(records).select(*keep, object_array(fields, keep_variant, kind_fields).alias("objs"))
    rec = rec.where(F.size("objs") > 0)
    if dedup:
        rec = dedup_positions(rec)
    out = rec.select(*keep, F.explode("objs").alias("o"))
    out_fields = [_names(f)[0] for f in fields]
    out_kinds = [_names(f)[0] + "__kind" for f in kind_fields]
    cols = [F.col("o.position").alias("position"), *[F.col(f"o.{_quote(f)}").alias(f) for f in out_fields],
            *[F.col(f"o.{_quote(f)}").alias(f) for f in out_kinds]]
    if keep_variant:
        cols.append(F.col("o.obj").alias("obj"))
    return out.select(*keep, *cols)


def spread_for_decoding(records: DataFrame) -> DataFrame:
    """Make sure JSON decoding runs on at least the cluster's parallelism.

    A scan of few large files can yield fewer tasks than cores. Then the raw
    records are hash-partitioned by delivery position first; the later
    de-duplication of whole rows is already satisfied by that partitioning,
    so this moves the one shuffle ahead of decoding instead of adding one.
    Wide scans (the normal case on a cluster) are left alone, and decoding
    happens before the shuffle so it carries only the requested fields.
    """
    if records.isStreaming:
        return records
    cores = records.sparkSession.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() >= cores:
        return records
    return records.repartition(cores, "topic", "partition", "offset")


def parse_log_objects(records: DataFrame, fields: Sequence[str] = LOG_FIELDS) -> DataFrame:
    """Every record decoded into log objects, repeats included: topic,
    partition, offset, position and the declared fields."""
    return log_objects(records, fields, dedup=False, keep=("topic", "partition", "offset"))


def corrupt_records(records: DataFrame) -> DataFrame:
    """Records whose payload is neither empty, blank, a JSON object nor a JSON
    array that holds one: kept apart from summaries with their position, never
    dropped."""
    objectless = F.expr("kind = 'array' AND NOT exists(CASE WHEN kind = 'array' THEN CAST(parsed AS array<variant>) END, "
                        "e -> schema_of_variant(e) LIKE 'OBJECT%')")
    return (classify(records).where((F.col("kind") == CORRUPT) | objectless)
            .select("topic", "partition", "offset", "timestamp", F.col("text").alias("corrupt_record")))


def value_kind(v: Column) -> Column:
    """JSON kind of a VARIANT value: array, boolean, null, number, object or string."""
    s = F.schema_of_variant(v)
    return (
        F.when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def infer_log_schema(records: DataFrame) -> DataFrame:
    """Union of top-level field names over all log objects, with how many
    objects hold each field and the sorted JSON kinds its values take."""
    objs = log_objects(records, [], dedup=False, keep=(), keep_variant=True)
    fields = objs.select(F.explode(F.col("obj").cast("map<string,variant>")).alias("field", "v"))
    return (fields.groupBy("field")
            .agg(F.count("*").alias("objects"), F.array_sort(F.collect_set(value_kind(F.col("v")))).alias("kinds"))
            .orderBy("field"))
