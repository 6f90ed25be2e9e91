"""Triage and outlier detection over the summary store.

Triage reports every frequent failure and, for the rare ones, one typical
representative per cluster: rare rows are clustered on TF-IDF of their
analysis text into at most ``k = frequent rows div 2`` clusters and the member
nearest each centre is reported. Outlier detection clusters all rows into
three groups and reports the rows farthest from their centre.

Two flavours exist. The fitted jobs use hashed features and k-means, as in
production. The supplied-centre reports use exact terms and deterministic
centres (the texts first by hex MD5), so every number can be checked exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators import alerts, jobs, scoring, selection
from faultline.operators.jobs import fit_text_clusters
from faultline.operators import summary as ops
from faultline.schema import OUTLIER_CLUSTERS, OUTLIER_RANK
from faultline.sources.tables import read_table


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "failure_summaries")


def triage_k(summary_distinct: DataFrame) -> int:
    """``k = (distinct frequent rows) div 2``, the triage cluster budget."""
    return int(ops.cluster_budget(summary_distinct).first()["k"])


# ---------------------------------------------------------------- supplied centres

def _triage_scored(spark: SparkSession, tables_dir: str, distinct_rows: bool = False) -> tuple[DataFrame | None, int]:
    summ = _summary(spark, tables_dir)
    k = triage_k(summ.distinct())
    rows = summ.distinct() if distinct_rows else summ
    rare = scoring.with_texts(ops.rare_failures(rows)).drop("doc")
    if k <= 1 or rare.isEmpty():
        return None, k
    return scoring.score_exact(rare, k), k


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def distinct_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored rare rows, one per distinct (display text, analysis text, cluster)."""
    scored, _ = _triage_scored(spark, tables_dir)
    if scored is None:
        return _empty(spark, "display_text string, analysis_text string, cluster int, square_distance double")
    return selection.distinct_scored(scored)


def cluster_min_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-empty cluster of scored rare rows: members and smallest distance."""
    scored, _ = _triage_scored(spark, tables_dir)
    if scored is None:
        return _empty(spark, "cluster int, members bigint, min_square_distance double")
    return selection.cluster_min_distance(scored)


def nearest_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scored rare row at its cluster's smallest distance, ties kept."""
    scored, _ = _triage_scored(spark, tables_dir)
    if scored is None:
        return _empty(spark, "cluster int, display_text string, analysis_text string, square_distance double")
    return selection.nearest_members(scored)


def cluster_representatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One representative per non-empty cluster, ties to the smallest text."""
    scored, _ = _triage_scored(spark, tables_dir)
    if scored is None:
        return _empty(spark, "cluster int, display_text string, square_distance double")
    return selection.cluster_representatives(scored)


def triage_supplied_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triage representatives against deterministic centres over distinct rows."""
    scored, _ = _triage_scored(spark, tables_dir, distinct_rows=True)
    if scored is None:
        return _empty(spark, "cluster int, display_text string, analysis_text string, square_distance double")
    best = scored.groupBy("cluster").agg(
        F.min(F.struct("square_distance", "display_text", "analysis_text")).alias("b"))
    return best.select("cluster", "b.display_text", "b.analysis_text", "b.square_distance")


def alert_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of a triage alert: frequent rows, then cluster representatives."""
    summ = _summary(spark, tables_dir)
    frequent = scoring.with_texts(ops.frequent_failures(summ.distinct()))
    scored, k = _triage_scored(spark, tables_dir)
    reps = selection.cluster_representatives(scored) if scored is not None else None
    return alerts.alert_items(frequent, reps)


def assign_clusters(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Rare rows assigned to eight supplied centres; sizes per centre."""
    rare = scoring.with_texts(ops.rare_failures(_summary(spark, tables_dir))).drop("doc")
    scored = scoring.score_exact(rare, k)
    ids = spark.range(k).select(F.col("id").cast("int").alias("cluster"))
    sizes = scored.groupBy("cluster").agg(F.count("*").alias("rows"),
                                          F.count_distinct("analysis_text").alias("distinct_texts"))
    return ids.join(sizes, "cluster", "left").fillna(0, ["rows", "distinct_texts"])


def _outlier_scored(spark: SparkSession, tables_dir: str, distinct_rows: bool = False) -> DataFrame:
    summ = _summary(spark, tables_dir)
    rows = summ.distinct() if distinct_rows else summ
    return scoring.score_exact(scoring.with_texts(rows).drop("doc"), OUTLIER_CLUSTERS)


def square_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct analysis text: copies, nearest of three supplied centres
    and the unrounded squared distance to it."""
    scored = _outlier_scored(spark, tables_dir)
    return (scored.groupBy("analysis_text", "cluster", "raw_distance").agg(F.count("*").alias("copies"))
            .select("analysis_text", "copies", "cluster", F.col("raw_distance").alias("square_distance")))


def outlier_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows scored and the fifth-largest rounded distance, repeats counted."""
    return selection.outlier_threshold(_outlier_scored(spark, tables_dir), OUTLIER_RANK)


def outlier_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scored row at or beyond the outlier cut-off (ties kept)."""
    out = selection.outliers(_outlier_scored(spark, tables_dir), OUTLIER_RANK)
    return out.select("batch_id", "analysis_text", "cluster", "square_distance")


def headline_outlier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single farthest scored row, ties to the smallest text then batch."""
    head = selection.headline_outlier(_outlier_scored(spark, tables_dir))
    return head.select("batch_id", "analysis_text", "square_distance")


def clustering_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WSSSE of the supplied-centre outlier scoring per centre and in total."""
    return selection.clustering_cost(_outlier_scored(spark, tables_dir), OUTLIER_CLUSTERS, "raw_distance")


def outliers_supplied_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outliers of distinct rows against three supplied centres."""
    out = selection.outliers(_outlier_scored(spark, tables_dir, distinct_rows=True), OUTLIER_RANK)
    return out.select("batch_id", "analysis_text", "cluster", "square_distance")


# ---------------------------------------------------------------- fitted (k-means)

def _per_text(docs: DataFrame, fit) -> DataFrame:
    return (fit.assignment.join(docs.select("doc", "analysis_text", "copies"), "doc")
            .select("analysis_text", "copies", "cluster", "square_distance", "rounded_distance"))


def kmeans_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rare rows clustered on hashed TF-IDF into the triage budget: per text,
    copies, cluster and squared distance to its centre."""
    summ = _summary(spark, tables_dir)
    k = triage_k(summ.distinct())
    rare = scoring.with_texts(ops.rare_failures(summ)).select("analysis_text")
    if k <= 1 or rare.isEmpty():
        return _empty(spark, "analysis_text string, copies bigint, cluster int, square_distance double")
    docs, fit = fit_text_clusters(rare, k)
    return _per_text(docs, fit).drop("rounded_distance")


def _outlier_fit(spark: SparkSession, tables_dir: str):
    rows = scoring.with_texts(_summary(spark, tables_dir)).select("analysis_text")
    return fit_text_clusters(rows, OUTLIER_CLUSTERS)


def cluster_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted outlier centres: one row per centre and non-zero bucket."""
    docs, fit = _outlier_fit(spark, tables_dir)
    members = fit.assignment.join(docs.select("doc", "copies"), "doc").groupBy("cluster") \
        .agg(F.sum("copies").alias("members"))
    return (fit.centres.where(F.col("weight") != 0).join(F.broadcast(members), "cluster")
            .select("cluster", "bucket", "weight", F.col("members").cast("bigint")))


def outlier_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows clustered into three groups: per text, cluster and distance."""
    docs, fit = _outlier_fit(spark, tables_dir)
    return _per_text(docs, fit).drop("rounded_distance")


def fitted_outlier_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per text: cluster, distance and whether it is among the farthest five
    rows (repeats counted, ties kept)."""
    docs, fit = _outlier_fit(spark, tables_dir)
    per_text = _per_text(docs, fit).persist()
    rows = per_text.select("square_distance", F.explode(F.array_repeat(F.lit(1), F.least("copies", F.lit(OUTLIER_RANK)).cast("int"))))
    t = selection.threshold_value(rows, OUTLIER_RANK)
    return per_text.select("analysis_text", "copies", "cluster", "square_distance",
                           (F.col("square_distance") >= F.lit(t)).alias("is_outlier"))


def fitted_representatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typical rare failure of each fitted cluster: the member nearest its
    k-means centre, ties to the smallest display text."""
    summ = _summary(spark, tables_dir)
    k = triage_k(summ.distinct())
    rare = scoring.with_texts(ops.rare_failures(summ))
    if k <= 1 or rare.isEmpty():
        return _empty(spark, "cluster int, display_text string, analysis_text string, square_distance double")
    docs, fit = fit_text_clusters(rare.select("analysis_text"), k)
    scored = rare.join(fit.assignment, "doc")
    best = scored.groupBy("cluster").agg(
        F.min(F.struct("rounded_distance", "display_text", "analysis_text", "square_distance")).alias("b"))
    return best.select("cluster", "b.display_text", "b.analysis_text", "b.square_distance")


# ---------------------------------------------------------------- end-to-end jobs

def _working_outbox(spark: SparkSession, tables_dir: str, job: str) -> str:
    """A copy of the stored outbox in a fresh folder, for a job to append to."""
    from faultline.session import run_dir

    path = run_dir(spark, job)
    read_table(spark, tables_dir, "alert_outbox").write.mode("overwrite").parquet(path)
    return path


def failure_triage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triage the batches no triage alert has consumed; the alert rows are
    appended to (a copy of) the outbox and returned."""
    path = _working_outbox(spark, tables_dir, "triage_outbox")
    return jobs.triage_job(spark, _summary(spark, tables_dir), path, read_table(spark, tables_dir, "alert_targets"))


def outlier_alert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier alerts for the batches no outlier alert has consumed; appended
    to (a copy of) the outbox and returned."""
    path = _working_outbox(spark, tables_dir, "outlier_outbox")
    return jobs.outlier_job(spark, _summary(spark, tables_dir), path, read_table(spark, tables_dir, "alert_targets"))


def triage_digest_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The triage alert that the pending batches would give, without storing it."""
    digest = jobs.triage_digest(_summary(spark, tables_dir), read_table(spark, tables_dir, "alert_outbox"))
    if digest is None:
        return _empty(spark, "n_frequent bigint, k bigint, n_items bigint, batch_ids array<bigint>, body string")
    return digest.select("n_frequent", "k", "n_items", "batch_ids", F.col("message").alias("body"))


def saved_model_outlier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New failures far from all groups of those already alerted on: the groups
    are learnt from the known rows, saved, and read back to score every row."""
    from faultline.operators import outlier_model
    from faultline.session import run_dir
    from faultline.sources.outbox import consumed_batches

    used = consumed_batches(read_table(spark, tables_dir, "alert_outbox"), "outliers").select("batch_id", F.lit(True).alias("known"))
    rows = (scoring.with_texts(_summary(spark, tables_dir).distinct()).select("batch_id", "analysis_text")
            .join(used, "batch_id", "left").withColumn("known", F.col("known").isNotNull()).checkpoint())
    known = rows.where("known")
    if known.isEmpty():
        return _empty(spark, "batch_id bigint, known boolean, analysis_text string, cluster int, "
                             "square_distance double, is_outlier boolean")
    path = run_dir(spark, "outlier_model")
    outlier_model.save(known, path, OUTLIER_CLUSTERS, OUTLIER_RANK)
    scored = outlier_model.score(rows, path)
    return scored.select("batch_id", "known", "analysis_text", "cluster", "square_distance",
                         (F.col("far") & ~F.col("known")).alias("is_outlier"))
