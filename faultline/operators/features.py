"""Text features in long form: terms, hashed buckets and TF-IDF weights.

Documents are distinct texts with a ``copies`` count, so repeated rows are
tokenised once but still weigh on document frequencies and cluster means.
Vectors are kept in long form, one row per (document, term or bucket), which
is what joins and aggregations need; MLlib vectors are built only for fitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.text import tokenize
from faultline.schema import NUM_FEATURES

VECTOR_JSON = "v struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"


def documents(rows: DataFrame, text_col: str = "analysis_text") -> DataFrame:
    """Distinct texts: ``doc`` (hex MD5 of the text), the text and ``copies``,
    the number of rows holding it."""
    return (rows.groupBy(F.col(text_col).alias("analysis_text"))
            .agg(F.count("*").alias("copies"))
            .withColumn("doc", F.md5(F.col("analysis_text"))))


def with_terms(docs: DataFrame) -> DataFrame:
    """Add ``terms``: the tokenised analysis text."""
    return docs.withColumn("terms", tokenize("analysis_text"))


def exact_term_frequencies(docs: DataFrame) -> DataFrame:
    """(doc, copies, term, tf): raw count of each exact term in each document."""
    return (with_terms(docs).select("doc", "copies", F.explode("terms").alias("term"))
            .groupBy("doc", "copies", "term").agg(F.count("*").cast("double").alias("tf")))


def hashing_tf(num_features: int = NUM_FEATURES):
    from pyspark.ml.feature import HashingTF

    return HashingTF(inputCol="terms", outputCol="raw_features", numFeatures=num_features)


def vector_entries(vectors: DataFrame, vector_col: str, index_name: str, value_name: str, keep=("doc", "copies")) -> DataFrame:
    """Explode a sparse MLlib vector column into (index, value) rows without
    densifying it (the vector is read as its JSON structure). An outer explode
    keeps Spark from building each vector once more to filter empty ones."""
    v = F.from_json(F.to_json(F.struct(F.col(vector_col).alias("v"))), VECTOR_JSON)["v"]
    return (vectors.select(*keep, F.arrays_zip(v["indices"].alias("i"), v["values"].alias("x")).alias("e"))
            .select(*keep, F.explode_outer("e").alias("e")).where("e IS NOT NULL")
            .select(*keep, F.col("e.i").alias(index_name), F.col("e.x").alias(value_name)))


def hashed_term_frequencies(docs: DataFrame, num_features: int = NUM_FEATURES, keep=("doc", "copies")) -> DataFrame:
    """(doc, copies, bucket, tf): term counts per hashed bucket, colliding terms
    adding up. Buckets are MLlib's: MurmurHash3 x86 32-bit of the UTF-8 term,
    seed 42, non-negative modulo ``num_features``. ``keep`` names the columns of
    ``docs`` that go along, so that none has to be joined back."""
    vec = hashing_tf(num_features).transform(with_terms(docs))
    return vector_entries(vec, "raw_features", "bucket", "tf", keep)


def tf_idf(tf: DataFrame, docs: DataFrame, key: str, bounded_keys: int | None = None) -> DataFrame:
    """Weight term counts by inverse document frequency, unnormalised:
    ``weight = tf * ln((m + 1) / (df + 1))`` where m counts documents with
    their copies and df(key) the documents holding the key.

    With ``bounded_keys`` (the hashed case) the df table has at most that many
    rows and is broadcast; otherwise it is a shuffle join on the key, where
    adaptive skew handling splits the partitions of very common terms.
    Returns the columns of ``tf`` with df and weight.
    """
    m = docs.agg(F.sum("copies")).first()[0] or 0
    df = tf.groupBy(key).agg(F.sum("copies").alias("df"))
    df = df.hint("merge") if bounded_keys is None else F.broadcast(df)
    idf = F.log((F.lit(float(m)) + 1.0) / (F.col("df") + 1.0))
    return tf.join(df, key).select(*tf.columns, "df", (F.col("tf") * idf).alias("weight"))


def norms(weights: DataFrame) -> DataFrame:
    """Per document: squared norm and number of non-empty keys."""
    return weights.groupBy("doc").agg(
        F.sum(F.col("weight") * F.col("weight")).alias("norm2"),
        F.count("*").alias("n_keys"))
