"""Hashed and exact term frequencies and IDF weights."""

import math

from pyspark.sql import functions as F

from faultline.operators import features as feat
from faultline.plans import summary
from tests.helpers import summary_rows


def _docs(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "analysis_text string")
    return feat.documents(rows)


def test_known_buckets(spark):
    tf = feat.hashed_term_frequencies(_docs(spark, ["java at error "]), 10000)
    assert {r["bucket"] for r in tf.collect()} == {3967, 9162, 2207}
    empty = feat.hashed_term_frequencies(_docs(spark, [""]), 10000).collect()
    assert [(r["bucket"], r["tf"]) for r in empty] == [(3372, 1.0)]


def test_bucket_counts_sum_to_term_count(spark):
    texts = ["a b a c", "x  y", "Upper lower UPPER", "one"]
    docs = _docs(spark, texts)
    tf = feat.hashed_term_frequencies(docs, 16)
    sums = {r["doc"]: r["s"] for r in tf.groupBy("doc").agg(F.sum("tf").alias("s")).collect()}
    n_terms = {r["doc"]: r["n"] for r in feat.with_terms(docs).select("doc", F.size("terms").alias("n")).collect()}
    assert sums == {d: float(n) for d, n in n_terms.items()}


def test_idf_of_terms_in_three_one_and_no_documents(spark):
    docs = _docs(spark, ["common rare", "common", "common"])
    w = feat.tf_idf(feat.exact_term_frequencies(docs), docs, "term")
    idf = {r["term"]: r["weight"] / r["tf"] for r in w.collect()}
    assert idf["common"] == 0.0
    assert math.isclose(idf["rare"], math.log(4 / 2))


def test_repeated_rows_weigh_on_document_frequency(spark):
    rows = spark.createDataFrame([("a",), ("a",), ("b",)], "analysis_text string")
    docs = feat.documents(rows)
    w = {r["term"]: r for r in feat.tf_idf(feat.exact_term_frequencies(docs), docs, "term").collect()}
    assert w["a"]["df"] == 2 and w["b"]["df"] == 1
    assert math.isclose(w["a"]["weight"], math.log(4 / 3))


def test_term_frequencies_keep_their_text_without_a_join(spark, scratch_dir):
    rows = [{"batch_id": i, "date_time": "t", "message": m, "Number": 1} for i, m in enumerate(["java at", "java at", "error"])]
    summary_rows(spark, rows).write.parquet(f"{scratch_dir}/failure_summaries.parquet")
    tf = summary.hashed_term_frequencies(spark, scratch_dir)
    assert {tuple(r) for r in tf.collect()} == {("java at", 3967, 1.0), ("java at", 9162, 1.0), ("error", 2207, 1.0)}
    assert "Join" not in tf._jdf.queryExecution().executedPlan().toString()
