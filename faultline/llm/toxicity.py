"""Toxicity of texts by a counterfactually regularised linear classifier.

The classifier sees which words, and which beginnings of longer words, a text
holds. Training also swaps the identity terms of labelled texts, "women" for
"men" and so on, and penalises every change of the score, so that naming a
group is not itself taken for an insult.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms that may stand for one another, by what they name.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("girl", "boy"), ("female", "male"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("immigrants", "refugees", "locals"), ("disabled", "deaf", "blind"), ("old", "young"),
)
_SWAPS = {a: [b for b in group if b != a] for group in IDENTITY_TERMS for a in group}
_WORD = re.compile(r"[^\W\d_]+")
#: Lengths of word beginnings, which stand with a hyphen behind them.
BEGINNINGS = (4, 5)


def features(text: str | None) -> set[str]:
    """The distinct words of a text in lower case and beginnings of longer ones."""
    words = set(_WORD.findall((text or "").lower()))
    return words.union(*({w[:n] + "-" for w in words if len(w) > n} for n in BEGINNINGS))


def swapped(found: set[str]) -> set[str] | None:
    """The features with each identity term replaced by the next of its group;
    None if there is none."""
    terms = sorted(found & _SWAPS.keys())
    if not terms:
        return None
    out = found - set(terms) - {t[:n] + "-" for t in terms for n in BEGINNINGS}
    return out | features(" ".join(_SWAPS[t][0] for t in terms))


def _matrix(rows: Iterable[set[str]], index: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all rows and the row of each."""
    found, sizes = array("i"), []
    for row in rows:
        known = sorted(index[f] for f in row & index.keys())
        found.extend(known)
        sizes.append(len(known))
    return np.array(found, dtype=np.int64), np.repeat(np.arange(len(sizes)), sizes)


def fit(texts: list[str], toxic: list[int], penalty: float = 10.0, ridge: float = 3e-4, steps: int = 150) -> dict[str, float]:
    """Weights by feature, with the intercept under the empty string.

    Minimises the log loss, in which both classes weigh the same, plus ``penalty`` times the mean squared change of
    the logit when identity terms are swapped, plus ``ridge`` times the squared
    weights. Features count from three texts on, and only if they are at least
    twice as common in one class. Labels of one class only give an intercept.
    """
    y = np.array(toxic, dtype=float)
    if not len(y) or y.min() == y.max():
        return {"": -10.0 if not len(y) or y[0] == 0 else 10.0}
    bad, good = Counter(), Counter()
    for text, label in zip(texts, toxic, strict=True):  # features are found anew when needed: all at once, they outgrow the texts
        (bad if label else good).update(features(text))
    n_bad, n_good = y.sum(), len(y) - y.sum()
    telling = {f for f in bad.keys() | good.keys() if bad[f] + good[f] >= 3
               and abs(np.log((bad[f] + 0.5) / n_bad) - np.log((good[f] + 0.5) / n_good)) > np.log(2)}
    names = sorted(telling | (_SWAPS.keys() & (bad.keys() | good.keys())))
    index = {f: k for k, f in enumerate(names)}
    del bad, good, telling
    at, row_of = _matrix(map(features, texts), index)
    pairs = [(r, s) for t in texts if not _SWAPS.keys().isdisjoint(_WORD.findall(t.lower())) and (s := swapped(r := features(t)))]
    (at_a, row_a), (at_b, row_b) = _matrix([r for r, _ in pairs], index), _matrix([s for _, s in pairs], index)
    w, b, n, m = np.zeros(len(names)), 0.0, len(y), max(1, len(pairs))
    share = np.where(y > 0, 0.5 / n_bad, 0.5 / n_good)
    first, second = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(b + np.bincount(row_of, w[at], n), -30, 30)))
        change = np.bincount(row_b, w[at_b], m) - np.bincount(row_a, w[at_a], m)
        slope = np.bincount(at, ((p - y) * share)[row_of], len(w)) + 2 * ridge * w
        slope += 2 * penalty / m * (np.bincount(at_b, change[row_b], len(w)) - np.bincount(at_a, change[row_a], len(w)))
        slope = np.append(slope, ((p - y) * share).sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        move = 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return {"": float(b)} | {f: float(x) for f, x in zip(names, w, strict=True) if abs(x) > 1e-3}


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fifth of them, by id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(True))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> dict[str, float]:
    """Fit on labelled documents outside ``held_out``.

    One task fits on a sample by the hash of the id, of about ``max_rows``
    documents where there are more. It gets their distinct words only, which
    take much less memory than whole texts. A document with several labels is toxic if
    one of them says so; null labels say nothing.
    """
    known = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").where(~held_out())
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    share = min(1.0, max_rows / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    @F.arrow_udf("string")
    def distinct_words(texts: pa.Array) -> pa.Array:
        return pa.array([" ".join(sorted(set(_WORD.findall((t.as_py() or "").lower())))) for t in texts], pa.string())

    sample = docs.select("doc_id", "text").join(picked, "doc_id").select(distinct_words("text").alias("text"), F.col("toxic").cast("int").alias("toxic"))

    def weigh(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["text", "toxic"])
        weights = fit(rows["text"].tolist(), (rows["toxic"] > 0).astype(int).tolist())
        return pd.DataFrame({"feature": list(weights), "weight": list(weights.values())})

    fitted = sample.groupBy(F.lit(0).alias("_all")).applyInPandas(weigh, "feature string, weight double").collect()
    return {r["feature"]: r["weight"] for r in fitted} or fit([], [])


def score(docs: DataFrame, weights: dict[str, float], text_col: str = "text") -> DataFrame:
    """``docs`` with a column score, between 0 and 1: how likely each whole
    text is toxic. A null text scores as an empty one. A column named score is
    replaced. Only the texts are sent to Python."""
    words = {f: w for f, w in weights.items() if f and f[-1] != "-"}
    starts = {f[:-1]: w for f, w in weights.items() if f[-1:] == "-"}

    def toxic(text: str | None) -> float:
        found = set(_WORD.findall((text or "").lower()))
        logit = weights[""] + sum(sorted(words[w] for w in found & words.keys()))
        for n in BEGINNINGS:
            logit += sum(sorted(starts[s] for s in {w[:n] for w in found if len(w) > n} & starts.keys()))
        return float(1 / (1 + np.exp(-min(30.0, max(-30.0, logit)))))

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([toxic(t.as_py()) for t in texts], pa.float64())

    return docs.withColumn("score", scores(F.col(text_col)))
