"""The corpus operators over the tables of a folder, one job each.

Every job takes the session and the folder of the tables and reads its whole
table. Tokenizer files come from the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import bpe, centroids, chat, language, minhash, packing, pages, privacy, records, rules, search, toxicity, vectors
from faultline.session import run_dir
from faultline.sources.tables import read_table


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents with the group of near copies that each belongs to: sets of
    three-word shingles that share 85% of their union are linked."""
    return minhash.near_duplicates(read_table(spark, tables, "documents"), words=3, percent=85)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The place of each document in sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, tables, "documents"), tokenizer_path(), capacity=2048, end_id=0)


def token_record_files(spark: SparkSession, tables: str) -> DataFrame:
    """Token ids of all documents, written as binary records and read back."""
    index = records.write_records(
        read_table(spark, tables, "documents"), run_dir(spark, "token_records"), tokenizer_path(), end_id=2)
    return records.record_checksums(index).select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """What the quality rules measure in each document and whether it stays."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return rules.ledger(docs).select(
        "doc_id", *rules.MEASURES, "failures", (~rules.passes(rules.BASE)).alias("base_failed"),
        rules.passes(rules.STANDARD).alias("kept"))


def training_conversations(spark: SparkSession, tables: str) -> DataFrame:
    """Logged conversations without their snapshots, rendered as text."""
    turns = read_table(spark, tables, "conversations")
    return chat.render(turns, chat.maximal_conversations(turns))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is toxic, with those kept from training marked."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    weights = toxicity.train(docs, read_table(spark, tables, "labels"))
    return toxicity.score(docs, weights).select(
        "doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The article on each web page."""
    return pages.extract_main_text(read_table(spark, tables, "pages"))


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Checksums of the token ids of each document and of the text they decode to."""
    return bpe.round_trip(read_table(spark, tables, "documents"), tokenizer_path())


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Vectors with the group of near copies that each belongs to: those with a
    cosine of at least 0.95 are linked."""
    return vectors.near_duplicate_vectors(read_table(spark, tables, "embeddings"), cosine=0.95)


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document holds addresses, card and phone numbers."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = privacy.find_spans(docs, privacy.train(docs))
    count = lambda k: F.size(F.filter("base_spans", lambda s: s["kind"] == k)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{name}") for k, name in enumerate(privacy.KINDS)),
                        F.sha2(privacy.listed("base_spans"), 256).alias("base_sha256"), privacy.listed("spans").alias("spans"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document, with those kept from training marked."""
    return language.predict(read_table(spark, tables, "documents"))


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 documents most like each benchmark item, to judge what of a
    benchmark the corpus holds."""
    return search.ranked_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"), best=50)


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Vectors in 40 clusters, to balance what a corpus is about."""
    return centroids.centroid_clusters(read_table(spark, tables, "embeddings"), k=40, rounds=5)
