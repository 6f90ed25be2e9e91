"""Each stage of the corpus pipeline on texts made up for the test."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

STAGES = dict(pipeline.STAGES)
CLEAN = [i for i in range(200) if i % 4 != 1]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _text(i: int, words: str) -> str:
    return f"{words} " + " ".join(f"w{i}x{k}" for k in range(30))


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(i, _text(i, "you vile scum" if i % 4 == 1 else "a calm day")) for i in range(200)]
    rows += [(300, None), (301, ""), (302, "tiny"), (303, _text(2, "a calm day")), (304, _text(304, "mail a.b@c.de now")), (304, _text(304, "mail a.b@c.de now"))]
    return spark.createDataFrame([(i, t, None, "s", None if t is None else len(t)) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def tables(spark, corpus, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    corpus.where("doc_id < 200").selectExpr("doc_id", "1 AS quality", "CAST(doc_id % 4 = 1 AS INT) AS toxic").write.parquet(f"{folder}/labels.parquet")
    corpus.write.parquet(f"{folder}/documents.parquet")
    return folder


def _ids(rows):
    return sorted(r["doc_id"] for r in rows.collect())


def test_toxic_documents_go(spark, corpus, tables):
    """A quarter of the labelled texts is toxic, so one without words is likelier not."""
    kept = STAGES["toxicity"](spark, corpus, tables)
    assert kept.columns == corpus.columns and _ids(kept) == [*CLEAN, 300, 301, 302, 303, 304, 304]


def test_documents_that_fail_a_rule_go(spark, corpus, tables):
    kept = STAGES["quality rules"](spark, corpus, tables)
    assert kept.columns == corpus.columns and _ids(kept) == [*range(200), 303, 304, 304]


def test_one_of_each_group_of_copies_stays(spark, corpus, tables):
    kept = STAGES["near duplicates"](spark, corpus, tables)
    assert kept.columns == corpus.columns and _ids(kept) == [*range(200), 300, 301, 302, 304, 304]


def test_personal_data_is_replaced(spark, corpus, tables):
    done = STAGES["personal data"](spark, corpus, tables)
    changed = done.join(corpus.select("doc_id", F.col("text").alias("old")), "doc_id").where("NOT text <=> old").collect()
    assert done.columns == corpus.columns and done.count() == corpus.count()
    assert {(r["doc_id"], r["text"][:16], r["n_chars"] - len(r["text"])) for r in changed} == {(304, "mail [email] now", 0)}


@pytest.mark.parametrize("stage", STAGES)
def test_no_documents(spark, corpus, tables, stage):
    assert STAGES[stage](spark, corpus.limit(0), tables).count() == 0


def test_all_stages(spark, tables):
    assert {r["doc_id"] for r in pipeline.run(spark, tables).collect()} == {*CLEAN, 304}
