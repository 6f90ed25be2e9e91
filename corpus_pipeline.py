"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the one before it kept and
the folder of the tables, and returns a DataFrame. All but the last return the
columns of their input. ``run`` stores the result of every stage as Parquet
under the shared folder and reads it again for the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import minhash, packing, privacy, rules, toxicity
from faultline.llm.jobs import tokenizer_path
from faultline.session import run_dir
from faultline.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Without the documents that are more likely toxic than not."""
    weights = toxicity.train(docs, read_table(spark, tables, "labels"))
    rows = docs.select(F.struct("*").alias("_row"), "text")
    return toxicity.score(rows, weights).where("score < 0.5").select("_row.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Without the documents that fail a rule of the standard policy."""
    return rules.passing(docs, rules.STANDARD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies, that of the smallest id.
    Rows that repeat an id are one document; rows without an id stay."""
    copies = minhash.near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """With personal data replaced by its kind, and n_chars as the text then has them."""
    model = privacy.train(docs)
    rows = docs.select(F.struct("*").alias("_row"), "text")
    done = privacy.redact(privacy.find_spans(rows, model))
    new = {"text": F.col("text"), "n_chars": F.when(F.size("spans") > 0, F.length("text").cast("long")).otherwise(F.col("_row.n_chars"))}
    return done.select(*(new.get(c, F.col(f"_row.`{c}`")).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The place of each document in sequences of 2048 tokens. Few stretches are
    kept, as the Python workers also hold what the stages before needed."""
    return packing.pack_documents(docs, tokenizer_path(), capacity=2048, end_id=0, kept=50_000)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs, folder = read_table(spark, tables, "documents"), run_dir(spark, "corpus_pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
