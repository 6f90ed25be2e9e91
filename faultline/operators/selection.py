"""Picking rows from scored failures: representatives, outliers, costs.

Scored rows carry ``cluster`` and ``square_distance`` (and usually a rounded
copy used for ranking, so that floating noise never decides a tie).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_scored(scored: DataFrame) -> DataFrame:
    """Drop scored rows identical in display text, analysis text and cluster
    (after fitting, so repeats still weighed on IDF and centres)."""
    return scored.dropDuplicates(["display_text", "analysis_text", "cluster"]).select(
        "display_text", "analysis_text", "cluster", "square_distance")


def cluster_min_distance(scored: DataFrame, dist: str = "square_distance") -> DataFrame:
    """Per non-empty cluster: members and the smallest distance."""
    return scored.groupBy("cluster").agg(F.count("*").alias("members"), F.min(dist).alias("min_square_distance"))


def nearest_members(scored: DataFrame, dist: str = "square_distance") -> DataFrame:
    """Every distinct (cluster, display text, analysis text) at its cluster's
    smallest distance; ties all kept. The per-cluster minimum has one row per
    cluster and is broadcast."""
    mins = scored.groupBy("cluster").agg(F.min(dist).alias("_m"))
    return (scored.join(F.broadcast(mins), "cluster").where(F.col(dist) == F.col("_m"))
            .dropDuplicates(["cluster", "display_text", "analysis_text"])
            .select("cluster", "display_text", "analysis_text", F.col(dist).alias("square_distance")))


def cluster_representatives(scored: DataFrame, dist: str = "square_distance") -> DataFrame:
    """Exactly one member per non-empty cluster: the smallest distance, ties to
    the smallest display text. An aggregate of the smallest (distance, text)
    pair per cluster, partial before the shuffle, so a huge cluster never
    sits whole in one task."""
    best = scored.groupBy("cluster").agg(
        F.min(F.struct(F.col(dist).alias("d"), F.col("display_text").alias("t"))).alias("b"))
    return best.select("cluster", F.col("b.t").alias("display_text"), F.col("b.d").alias("square_distance"))


def outlier_threshold(scored: DataFrame, n: int = 5, dist: str = "square_distance") -> DataFrame:
    """One row: rows scored and the n-th largest distance, duplicates counted
    (the smallest distance when there are fewer than n rows). The top n is a
    bounded per-task top-k."""
    top = scored.select(dist).orderBy(F.desc(dist)).limit(n)
    t = top.agg(F.min(dist).alias("threshold"))
    c = scored.agg(F.count("*").alias("n_rows"))
    return _one_row(c, t)


def _one_row(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two one-row aggregates side by side."""
    return a.withColumn("_j", F.lit(1)).join(b.withColumn("_j", F.lit(1)), "_j").drop("_j")


def threshold_value(scored: DataFrame, n: int = 5, dist: str = "square_distance"):
    """The n-th largest distance as a number (None when there are no rows)."""
    row = scored.select(dist).orderBy(F.desc(dist)).limit(n).agg(F.min(dist)).first()
    return None if row is None else row[0]


def outliers(scored: DataFrame, n: int = 5, dist: str = "square_distance") -> DataFrame:
    """Rows at or beyond the n-th largest distance, so ties can give more than n."""
    t = threshold_value(scored, n, dist)
    if t is None:
        return scored.limit(0)
    return scored.where(F.col(dist) >= F.lit(t))


def headline_outlier(scored: DataFrame, dist: str = "square_distance", text: str = "analysis_text",
                     then: str = "batch_id") -> DataFrame:
    """The single farthest row; ties to the smallest text, then the smallest
    ``then`` column."""
    return scored.orderBy(F.desc(dist), F.asc(text), F.asc(then)).limit(1)


def clustering_cost(scored: DataFrame, clusters: int, dist: str = "square_distance") -> DataFrame:
    """Within-set sum of squared errors per cluster 0..clusters-1 (empty ones
    as 0) and in total (cluster NULL)."""
    spark = scored.sparkSession
    ids = spark.range(clusters).select(F.col("id").cast("int").alias("cluster"))
    per = scored.groupBy("cluster").agg(F.count("*").alias("rows"), F.sum(dist).alias("wssse"))
    per = ids.join(per, "cluster", "left").fillna({"rows": 0, "wssse": 0.0})
    total = scored.agg(F.count("*").alias("rows"), F.coalesce(F.sum(dist), F.lit(0.0)).alias("wssse")) \
        .select(F.lit(None).cast("int").alias("cluster"), "rows", "wssse")
    return per.select("cluster", "rows", "wssse").unionByName(total)
