"""Jobs over the stored failure summaries and the alert outbox.

Each function takes a session and the folder holding the tables and returns
its report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.text import analysis_text as analysis_text_col
from faultline.functions.text import display_text as display_text_col
from faultline.functions.text import split_dotted as split_dotted_col
from faultline.functions.text import tokenize
from faultline.operators import alerts, archive, audits, families, features, history, known, summary as ops
from faultline.schema import NUM_FEATURES, SUMMARY_STORE_COLUMNS
from faultline.sources import outbox as ob
from faultline.sources import stores
from faultline.sources.tables import read_table, table_path


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "failure_summaries")


def _outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "alert_outbox")


def summary_store_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accumulated summary row with the pinned 19-column schema."""
    return stores.read_summary(spark, table_path(tables_dir, "failure_summaries"))


def pending_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per detector, the summary rows of batches it has not consumed yet."""
    return ob.pending_batches(_summary(spark, tables_dir), _outbox(spark, tables_dir))


def frequent_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows whose per-batch count marks a frequent failure (Number >= 3)."""
    return ops.frequent_failures(_summary(spark, tables_dir))


def rare_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows counted as rare failures (Number <= 2, zero included)."""
    return ops.rare_failures(_summary(spark, tables_dir))


def cluster_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The triage cluster budget over distinct stored rows."""
    return ops.cluster_budget(_summary(spark, tables_dir).distinct())


def display_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's display text: time, level, thread, message, first two frames."""
    return _summary(spark, tables_dir).select("batch_id", "Number", display_text_col().alias("display_text"))


def split_dotted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message and first two frames with every dot turned into a space."""
    return _summary(spark, tables_dir).select(
        "batch_id", split_dotted_col("message").alias("message_words"),
        split_dotted_col("stack_trace_01").alias("frame1_words"),
        split_dotted_col("stack_trace_02").alias("frame2_words"))


def analysis_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's analysis text (message and first two frames, dots as spaces)."""
    return _summary(spark, tables_dir).select("batch_id", "Number", analysis_text_col().alias("analysis_text"))


def tokenize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct analysis texts split into lower-case terms."""
    texts = _summary(spark, tables_dir).select(analysis_text_col().alias("analysis_text")).distinct()
    return texts.select("analysis_text", tokenize("analysis_text").alias("terms")) \
        .withColumn("n_terms", F.size("terms"))


def hashed_term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term counts of each distinct analysis text per hashed bucket of 10,000."""
    rows = _summary(spark, tables_dir).select(analysis_text_col().alias("analysis_text"))
    return features.hashed_term_frequencies(features.documents(rows), NUM_FEATURES, keep=("analysis_text",))


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed TF-IDF weights of the rare rows (repeats counted as documents)."""
    rows = ops.rare_failures(_summary(spark, tables_dir)).select(analysis_text_col().alias("analysis_text"))
    docs = features.documents(rows).persist()
    tf = features.hashed_term_frequencies(docs, NUM_FEATURES, keep=("analysis_text", "copies"))
    return features.tf_idf(tf, docs, "bucket", bounded_keys=NUM_FEATURES).drop("copies")


def frequent_alert_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert body reporting every distinct frequent row, by batch then text."""
    items = (ops.frequent_failures(_summary(spark, tables_dir).distinct())
             .select("batch_id", display_text_col().alias("text")))
    return alerts.alert_digest(items, "text", ("batch_id", "text")).select("n_items", "body")


def unalerted_frequent_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent rows in batches no triage alert has consumed: the next run's backlog."""
    pending = ob.pending_rows(_summary(spark, tables_dir).distinct(), _outbox(spark, tables_dir), "triage")
    return ops.frequent_failures(pending).select(
        "batch_id", "date_time", "log_level", "multi_thread_id", "message", "stack_trace_01", "stack_trace_02", "Number")


def signature_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored signature across batches."""
    return history.signature_history(_summary(spark, tables_dir))


def frequent_signature_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive stored batches in which a signature stayed frequent."""
    return history.frequent_signature_streaks(_summary(spark, tables_dir))


def rare_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of batch time: frequent, rare and zero-count rows."""
    return history.rare_share_daily(_summary(spark, tables_dir))


def summary_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing rows per integrity check of the summary store."""
    return audits.summary_integrity_check(_summary(spark, tables_dir))


def outbox_consumption_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert bookkeeping per detector."""
    return audits.outbox_consumption_audit(_outbox(spark, tables_dir), _summary(spark, tables_dir))


def duplicate_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts sent twice within a minute with identical content."""
    return audits.duplicate_alerts(_outbox(spark, tables_dir), 60)


def alert_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each stored batch waited for a detector's first alert."""
    return audits.alert_latency(_summary(spark, tables_dir), _outbox(spark, tables_dir))


def batch_triage_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored batch: row counts by class and whether (and when) each
    detector alerted on it, so the backlog of either detector is visible."""
    return audits.batch_triage_status(_summary(spark, tables_dir), _outbox(spark, tables_dir))


def approx_number_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log level: approximate p50 / p90 / p99 of per-batch failure counts."""
    from faultline.operators.feed_reports import approx_number_quantiles as q

    return q(_summary(spark, tables_dir))


def summary_store_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the summaries into a batch-partitioned Parquet store, replay the
    batches that arrived twice, and read the store back: each distinct row
    once, however often a batch is written."""
    from faultline.session import run_dir

    summ = _summary(spark, tables_dir)
    path = run_dir(spark, "summary_store")
    first = summ.distinct()
    stores.write_summary_parquet(first, path)
    replayed = (summ.groupBy(*SUMMARY_STORE_COLUMNS).count().where(F.col("count") > 1)
                .select("batch_id").distinct())
    again = first.join(replayed, "batch_id", "left_semi")
    stores.write_summary_parquet(again, path)
    return stores.read_summary(spark, path)


def summary_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the store as headerless CSV, one folder per batch, and read it back."""
    from faultline.session import run_dir

    path = run_dir(spark, "summary_csv")
    stores.write_summary_csv(_summary(spark, tables_dir), path)
    return stores.read_summary_csv(spark, path)


def alert_outbox_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append one digest per detector to a copy of the outbox, twice, and read
    the outbox back: old rows unchanged, new rows once each with new ids."""
    from faultline.session import run_dir
    from faultline.schema import OUTBOX_SCHEMA

    path = run_dir(spark, "outbox")
    old = _outbox(spark, tables_dir)
    old.write.mode("overwrite").parquet(path)
    targets = read_table(spark, tables_dir, "alert_targets")
    largest = (old.where(F.col("batch_ids").isNotNull())
               .select("detector", F.size("batch_ids").alias("n"), "batch_ids", "alert_id")
               .groupBy("detector").agg(F.max(F.struct("n", F.col("alert_id") * -1, "batch_ids")).alias("m"))
               .select("detector", F.array_sort(F.array_distinct(
                   F.filter(F.col("m.batch_ids"), lambda x: x.isNotNull()))).alias("batch_ids")))
    digest = largest.select("detector", F.lit("test").alias("message"), F.lit(0).cast("bigint").alias("n_items"), "batch_ids")
    rows = ob.alert_rows(digest, targets)
    ob.append_alerts(spark, path, rows)
    ob.append_alerts(spark, path, rows)
    return spark.read.schema(OUTBOX_SCHEMA).parquet(path).select(
        "detector", "protocol", "endpoint", "n_items", "batch_ids")


def alert_recipient_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per alert digest: recipients reached, missed and switched off."""
    return audits.alert_recipient_fanout(_outbox(spark, tables_dir), read_table(spark, tables_dir, "alert_targets"))


def failure_family_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored failures merged over traces that differ by one caller frame, with
    the batches in which only the whole family is frequent."""
    return families.failure_families(_summary(spark, tables_dir))


def alert_completeness_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per triage digest: the frequent failures of its batches that it does not name."""
    return audits.alert_completeness(_outbox(spark, tables_dir), _summary(spark, tables_dir))


def summary_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summaries that both detectors have alerted on, moved to a daily archive;
    the others go to a new summary store."""
    from faultline.session import run_dir

    root = run_dir(spark, "summary_archive")
    archive.archive_summaries(spark, _summary(spark, tables_dir), _outbox(spark, tables_dir), f"{root}/archive", f"{root}/store")
    return archive.read_archive(spark, f"{root}/archive")


def known_failure_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each failure awaiting triage, the most similar one already alerted on."""
    return known.known_failures(_summary(spark, tables_dir), _outbox(spark, tables_dir))
