"""Column names, schemas and default parameters shared by the whole library."""

from pyspark.sql import types as T

# Number of stack-trace lines that form part of a failure signature.
SIGNATURE_FRAMES = 13
FRAMES = [f"stack_trace_{i:02d}" for i in range(1, SIGNATURE_FRAMES + 1)]

# A failure signature: level, thread and the first 13 stack-trace lines.
# The message is deliberately not part of the key.
SIGNATURE = ["log_level", "multi_thread_id", *FRAMES]

# The 16 fields of a log object that the jobs read.
LOG_FIELDS = ["log_level", "multi_thread_id", "message", *FRAMES]

# Every field kept by the raw archive, in archive order.
ARCHIVE_FIELDS = [
    "log_level", "multi_thread_id", "message",
    *[f"stack_trace_{i:02d}" for i in range(1, 16)],
    "timestamp", "request_id", "host", "logger", "mdc",
]

# The 18 summary columns in their stored order, plus the batch number.
SUMMARY_COLUMNS = ["date_time", "message", "log_level", "multi_thread_id", *FRAMES, "Number"]
SUMMARY_STORE_COLUMNS = ["batch_id", *SUMMARY_COLUMNS]

FEED_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("timestampType", T.IntegerType()),
])

SUMMARY_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in SUMMARY_COLUMNS[:-1]]
    + [T.StructField("Number", T.LongType())]
)

OUTBOX_SCHEMA = T.StructType([
    T.StructField("alert_id", T.LongType()),
    T.StructField("detector", T.StringType()),
    T.StructField("protocol", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("n_items", T.LongType()),
    T.StructField("batch_ids", T.ArrayType(T.LongType())),
    T.StructField("sent_at", T.TimestampNTZType()),
])

# Job defaults: batch intervals, marker, frequency cut, feature size, k-means
# seed and the outlier cluster count and rank.
AGGREGATE_INTERVAL_SECONDS = 120
MONITOR_INTERVAL_SECONDS = 2
MARKER = "EXP-"
MIN_FREQUENT_COUNT = 3
NUM_FEATURES = 10000
KMEANS_SEED = 10
OUTLIER_CLUSTERS = 3
OUTLIER_RANK = 5
DETECTORS = ("triage", "outliers")

# Canonical spellings of log levels.
LOG_LEVELS = ["ERROR", "WARN", "INFO", "FATAL", "DEBUG"]
ERROR_LEVELS = ["ERROR", "FATAL"]
