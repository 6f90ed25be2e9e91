"""Ranked search against scores worked out document by document."""

import math
import random
import re
from collections import Counter

import pytest

from faultline.llm import search
from faultline.sources.tables import read_table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def tokens(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked(docs, items, best):
    """Every document scored for every item, as (item, rank, document, score)."""
    counted = [(i, Counter(tokens(t))) for i, t in docs if tokens(t)]
    n_docs, total, df = len(counted), sum(c.total() for _, c in counted), Counter(t for _, c in counted for t in c)
    wanted, out = {}, []
    for item, text in items:
        wanted.setdefault(item, set()).update(tokens(text))
    for item, terms in wanted.items():
        scores = []
        for doc, c in counted:
            m = 50 + 50 * c.total() * n_docs // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                                for t in terms if c[t]), doc))
        out += [(item, r, doc, -s) for r, (s, doc) in enumerate(sorted(x for x in scores if x[0])[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize("best", [1, 5, 50])
def test_results_equal_those_of_scoring_every_document(spark, best, monkeypatch):
    monkeypatch.setattr(search, "SHARD_POSTINGS", 300)
    random.seed(best)
    words = [f"W{int(random.paretovariate(0.6))}" for _ in range(20_000)]
    docs = [(i, " ".join(random.choices(words, k=random.randint(1, 60)))) for i in range(600)]
    docs += [(700 + i, docs[3][1]) for i in range(60)]  # ties
    docs += [(900, None), (901, ""), (902, "\t-- "), (903, "W1 " * 50_000), (904, "ÀÉ w1 İ漢字 a_b")]
    items = [(f"q{i}", " ".join(random.choices(words, k=12))) for i in range(30)]
    items += [("none", "absent_"), ("null", None), ("q1", "more W1 terms"), ("odd", "Àé ÀÉ İ漢字, b")]
    found = search.ranked_documents(spark.createDataFrame(docs, "doc_id long, text string").withColumnRenamed("doc_id", "doc_id"),
                                    spark.createDataFrame(items, "item_id string, text string").selectExpr("*", "1 AS score"), best)
    assert sorted(map(tuple, found.collect())) == ranked(docs, items, best)


def test_a_stored_table_and_several_passes(spark, data_dir, monkeypatch):
    monkeypatch.setattr(search, "QUERY_BYTES", 4000)
    docs, items = (read_table(spark, str(data_dir / "sf0.001"), t) for t in ("documents", "benchmark"))
    found = search.ranked_documents(docs, items)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == ranked(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect(), 50)


def test_empty_tables(spark):
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert search.ranked_documents(some.limit(0), items).count() == 0 == search.ranked_documents(some, items.limit(0)).count()
    assert search.ranked_documents(some, items).count() == 1


def test_frequent_terms_open_no_accumulators():
    """The rare term decides the only place, so documents with the other one stay at 0."""
    import numpy as np

    shard = search.Shard(4, np.array([0, 1, 1, 1, 1]), np.arange(5) % 4, np.array([900, 100, 100, 100, 100]), 2)
    which, score = shard.search([(0, 10), (1, 1)], 1)
    assert which.tolist() == [0] and score.tolist() == [9100]
