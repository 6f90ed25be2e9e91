"""Language of texts: held-out accuracy, and rows out of the ordinary."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultline.llm import language
from faultline.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, logits string"


def test_grams_are_the_same_for_long_texts_cut_into_parts(monkeypatch):
    text = "Überall sind 12 Wörter, even ß and 漢字. " * 40
    whole = np.bincount(np.concatenate(list(language.grams(text))), minlength=language.BUCKETS)
    monkeypatch.setattr(language, "PART", 100)
    assert (np.bincount(np.concatenate(list(language.grams(text))), minlength=language.BUCKETS) == whole).all()
    assert not list(language.grams("12 ²½ _!")) and not list(language.grams(None))


def test_held_out_documents_get_their_language(spark, data_dir):
    docs = read_table(spark, str(data_dir / "sf0.01"), "documents")
    found = language.predict(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out AND lang IS NOT NULL").toPandas()
    right = found["lang"] == found["lang_pred"]
    assert len(found) > 150 and right.mean() > 0.97
    assert abs(found["score"].mean() - right.mean()) < 0.05  # calibrated


def test_odd_rows_have_a_defined_language(spark):
    ids = [i for i in range(400) if i != 7]
    rows = [(i, ("the cat is on the mat with them " if i % 2 else "le chat est sur la table avec eux ") * (1 + i % 3), "en" if i % 2 else "fr", "clash") for i in ids]
    rows += [(1000, None, "en", None), (1001, "", "fr", None), (1002, "12 +- ²", "en", None), (1003, "the cat " * 200_000, None, None),
             (1004, "le chat est sur la table", "de", None), (1004, "le chat est sur la table", "de", None), (None, "the cat is on the mat", "xx", None)]
    out = language.predict(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert len(out) == len(rows) and out["score"].between(0, 1).all()
    by_id = {r.doc_id: r for r in out.itertuples()}
    assert [(by_id[i].lang_pred, by_id[i].score) for i in (1000, 1001, 1002)] == [("und", 0)] * 3
    assert by_id[1003].lang_pred == "en" and (out["doc_id"] == 1004).sum() == 2
    assert "xx" not in set(out["lang_pred"])  # rows without an id never teach


@pytest.mark.parametrize("langs", [[], [None, None], ["en", "en"]])
def test_without_two_languages_there_is_nothing_to_tell_apart(spark, langs):
    rows = [(i, "some text", lang, "x") for i, lang in enumerate(langs)]
    out = language.predict(spark.createDataFrame(rows, SCHEMA)).select("lang_pred", "score").collect()
    assert [tuple(r) for r in out] == [("en", 1.0) if lang else ("und", 0.0) for lang in langs]


def test_labels_of_held_out_documents_are_never_read(spark, data_dir):
    docs = read_table(spark, str(data_dir / "sf0.001"), "documents")
    hidden = docs.withColumn("lang", F.when(~language.held_out(), F.col("lang")))
    a, b = (language.predict(d).orderBy("doc_id").collect() for d in (docs, hidden))
    assert a == b
