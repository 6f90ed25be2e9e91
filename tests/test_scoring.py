"""Nearest-centre assignment on long-form vectors, checked by hand and by
brute force."""

import math
import random

import pytest

from faultline.operators import features as feat
from faultline.operators import scoring


def _weights(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "analysis_text string")
    docs = feat.documents(rows)
    return docs, feat.tf_idf(feat.exact_term_frequencies(docs), docs, "term")


def test_clustering_by_hand(spark):
    texts = ["db timeout", "db timeout", "db timeout retry", "disk full", "disk full", "disk full again"]
    docs, w = _weights(spark, texts)
    # Supplied centres: the mean of the db rows and the mean of the disk rows.
    doc_of = {r["analysis_text"]: r["doc"] for r in docs.collect()}
    groups = {0: ["db timeout", "db timeout", "db timeout retry"], 1: ["disk full", "disk full", "disk full again"]}
    members = spark.createDataFrame([(doc_of[t], c) for c, ts in groups.items() for t in set(ts)], "doc string, cluster int")
    centres = scoring.cluster_means(w, docs, members, "term")
    best = {r["doc"]: r for r in scoring.nearest_centres(w, centres, "term").collect()}
    d = {t: best[doc_of[t]]["square_distance"] for t in set(texts)}
    assert math.isclose(d["db timeout"], 0.174379, abs_tol=1e-6)
    assert math.isclose(d["db timeout retry"], 0.697518, abs_tol=1e-6)
    assert best[doc_of["db timeout"]]["cluster"] == 0 and best[doc_of["disk full"]]["cluster"] == 1
    wssse = sum(d[t] for t in texts)
    assert math.isclose(wssse, 2.092553, abs_tol=1e-6)


@pytest.mark.parametrize("rare", [1, 3, 16])
def test_nearest_matches_brute_force(spark, rare, monkeypatch):
    """Whatever the number of centres from which a word counts as frequent."""
    monkeypatch.setattr(scoring, "RARE_CENTRES", rare)
    rng = random.Random(rare)
    words = ["a", "b", "c", "d", "e", "f", "g", "h"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 5))) for _ in range(60)] + ["", "zz"]
    docs, w = _weights(spark, texts)
    chosen = scoring.first_by_md5(docs, 12)
    centres = scoring.centre_vectors(w, chosen, "term")
    got = {r["doc"]: (r["cluster"], r["square_distance"]) for r in scoring.nearest_centres(w, centres, "term").collect()}
    vec = {}
    for r in w.collect():
        vec.setdefault(r["doc"], {})[r["term"]] = r["weight"]
    cvec = {r["cluster"]: vec.get(r["doc"], {}) for r in chosen.collect()}
    for r in docs.collect():
        v = vec.get(r["doc"], {})
        dists = sorted((round(sum((v.get(k, 0) - c.get(k, 0)) ** 2 for k in set(v) | set(c)), 6), i)
                       for i, c in cvec.items())
        assert got[r["doc"]][0] == dists[0][1]
        assert math.isclose(got[r["doc"]][1], dists[0][0], abs_tol=1e-6)


def test_blocks_together_find_the_nearest_of_all(spark, monkeypatch):
    """Documents and centres that fill several blocks, against brute force."""
    monkeypatch.setattr(scoring, "DOCS_TOGETHER", 7)
    monkeypatch.setattr(scoring, "CENTRES_TOGETHER", 3)
    rng = random.Random(5)
    vectors = [{k: rng.choice([1.0, 1.5, 2.0]) for k in rng.sample("abcdef", rng.randint(0, 4))} for _ in range(50)]
    docs = [(str(i), [(k, v[k]) for k in sorted(v)]) for i, v in enumerate(vectors)]
    centres = [(i, [(k, v[k]) for k in sorted(v)], i / 8) for i, v in enumerate(vectors[:10])]
    entries = "v array<struct<k: string, w: double>>"
    found = scoring._compared(spark.createDataFrame(docs, f"doc string, {entries}"),
                              spark.createDataFrame(centres, f"cluster int, {entries}, rest double"), 1e-6)
    expected = set()
    for i, v in enumerate(vectors):
        far = [c / 8 + sum((v.get(k, 0) - vectors[c].get(k, 0)) ** 2 for k in "abcdef") for c in range(10)]
        expected |= {(str(i), c, round(x, 9)) for c, x in enumerate(far) if x <= min(far) + 1e-6}
    assert {(r["doc"], r["cluster"], round(r["distance"], 9)) for r in found.collect()} == expected


def test_equal_norm_centres_tie_to_lower_cluster(spark):
    # Two centres with the same weights (different words, equal frequencies)
    # are equally far from a document sharing nothing with either.
    texts = ["p q", "r s", "t u v w"]
    docs, w = _weights(spark, texts)
    doc_of = {r["analysis_text"]: r["doc"] for r in docs.collect()}
    chosen = spark.createDataFrame([(doc_of["r s"], 0), (doc_of["p q"], 1)], "doc string, cluster int")
    best = {r["doc"]: r["cluster"] for r in scoring.nearest_centres(w, scoring.centre_vectors(w, chosen, "term"), "term").collect()}
    assert best[doc_of["t u v w"]] == 0


def test_texts_without_terms_keep_their_rows(spark):
    """A blank text lies at the origin; it is scored and may be a centre."""
    from faultline.operators import scoring

    rows = spark.createDataFrame([("disk full",), ("disk slow",), ("   ",), ("net down",), ("disk full",)], "analysis_text string")
    for k in (1, 2, 4):
        assert scoring.score_exact(rows, k).count() == 5


def test_compared_pairs_grow_with_the_rows(spark, data_dir, monkeypatch):
    """Ten times the failures, and ten times the centres, must not give a hundred times the pairs."""
    from faultline.plans import triage

    counts, sharing = [], scoring._sharing

    def counted(*args):
        pairs = sharing(*args)
        counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(scoring, "_sharing", counted)
    sizes = []
    for scale in ("sf0.01", "sf0.1"):
        counts.clear()
        rows = triage.distinct_scored(spark, str(data_dir / scale)).count()
        sizes.append(sum(counts) / rows)
    assert sizes[1] < 2 * sizes[0]


def test_scored_rows_are_never_broadcast(spark, scratch_dir):
    texts = [("a b",), ("a c",), ("d",), ("a b",)]
    spark.createDataFrame(texts, "analysis_text string").write.parquet(f"{scratch_dir}/rows")
    scored = scoring.score_exact(spark.read.parquet(f"{scratch_dir}/rows"), 3)
    assert sorted(r["square_distance"] for r in scored.collect()) == [0.0] * 4
    assert "Broadcast" not in scored._jdf.queryExecution().executedPlan().toString()
