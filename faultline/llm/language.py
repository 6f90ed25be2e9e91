"""Language of texts by sparse multinomial logistic regression.

Features are character n-grams, hashed into buckets and weighted by their share
of the text and by how few texts hold them. Weights are learnt by following the
regularised leader with an elastic net, which leaves most of them at zero. A
temperature then makes the probabilities match how often they are right.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Buckets for n-grams, and their lengths.
BUCKETS, LENGTHS = 1 << 16, (1, 2, 3)
#: Characters hashed at once; neighbouring parts overlap by an n-gram.
PART = 1 << 20
TEMPERATURES = [2.0 ** (k / 4) for k in range(-16, 17)]
UNKNOWN = "und"
_OTHER = re.compile(r"[\W\d_]+")


def grams(text: str | None) -> Iterator[np.ndarray]:
    """The buckets of all n-grams of a text, part by part. Anything between
    letters counts as one space; a text without letters has none."""
    clean = _OTHER.sub(" ", (text or "").lower()).strip()
    if not any(map(str.isalpha, clean)):
        return
    codes = np.frombuffer(f" {clean} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    for at in range(0, len(codes), PART):
        part = codes[at:at + PART + max(LENGTHS) - 1]
        new, value = min(PART, len(codes) - at), np.zeros(len(part), dtype=np.uint32)
        for n in range(1, max(LENGTHS) + 1):
            value = (value[:len(part) - n + 1] ^ part[n - 1:]) * np.uint32(0x9E3779B1)
            value ^= value >> np.uint32(15)
            if n in LENGTHS:
                yield (value[:new] & np.uint32(BUCKETS - 1)).astype(np.int32)


def shares(text: str | None, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets in a text and their TF-IDF: per cent of its n-grams times idf."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for part in grams(text):
        counts += np.bincount(part, minlength=BUCKETS)
    at = np.flatnonzero(counts)
    return at, 100 * counts[at] / max(1, counts.sum()) * idf[at]


class Model(NamedTuple):
    """What texts are scored with: the languages, weights by bucket and
    language that take in the idf, and an intercept for each language."""

    languages: list[str]
    weights: np.ndarray
    intercept: np.ndarray

    def logits(self, text: str | None) -> np.ndarray | None:
        """One value for each language; None for a text without letters."""
        total, count = np.zeros(len(self.languages)), 0
        for part in grams(text):
            count += len(part)
            total += np.bincount(part, minlength=BUCKETS) @ self.weights if len(part) > BUCKETS else self.weights[part].sum(axis=0)
        return self.intercept + 100 * total / count if count else None


def follow_leader(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, rounds: int = 4, rate: float = 0.5,
                  lasso: float = 0.05, ridge: float = 0.01) -> tuple[np.ndarray, np.ndarray]:
    """Weights by bucket and class, and intercepts, from (buckets, values,
    class) of each text, by the regularised leader of each single weight.
    ``lasso`` holds a weight at zero until its slopes outgrow it; ``ridge``
    shrinks the others."""
    z, n = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))  # the last row is the intercept
    penalty = np.full((BUCKETS + 1, 1), lasso)
    penalty[-1] = 0

    def leader(at: np.ndarray) -> np.ndarray:
        far = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -far / ((1 + np.sqrt(n[at])) / rate + ridge)

    random = np.random.default_rng(11)
    for _ in range(rounds):
        for r in random.permutation(len(rows)):
            at, value, label = np.append(rows[r][0], BUCKETS), np.append(rows[r][1], 1.0), rows[r][2]
            w = leader(at)
            logit = value @ w
            p = np.exp(logit - logit.max())
            p /= p.sum()
            p[label] -= 1
            slope = value[:, None] * p
            grown = n[at] + slope ** 2
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / rate * w
            n[at] = grown
    w = leader(np.arange(BUCKETS + 1))
    return w[:-1], w[-1]


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training: a quarter of them, by id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(True))


def text_frequencies(texts: DataFrame) -> np.ndarray:
    """How many texts of the only column hold each bucket; the last entry
    counts the texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(BUCKETS + 1, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                here = np.zeros(BUCKETS + 1, dtype=bool)
                for part in grams(text.as_py()):
                    here[part] = here[-1] = True
                held += here
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(held)), pa.array(held[held > 0])], names=["bucket", "texts"])

    out = np.zeros(BUCKETS + 1, dtype=np.int64)
    for bucket, n in texts.mapInArrow(count, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts")).collect():  # BUCKETS + 1 at most
        out[bucket] = n
    return out


def _picked(rows: int, column: str = "n") -> Column:
    """Whether a document belongs to the sample of about ``rows`` of its language."""
    return F.pmod(F.xxhash64("doc"), F.lit(1_000_000)) < F.lit(1_000_000 * rows) / F.col(column)


def train(known: DataFrame, language_rows: int = 2000) -> Model:
    """A model from documents (doc, text, lang) without nulls.

    Text frequencies cover all of them. The weights are fitted in one task on
    about ``language_rows`` documents of each language, picked by id; the
    intercepts then take in how frequent each language is among all.
    """
    counts = dict(known.groupBy("lang").count().collect())  # one row for each language
    names = sorted(counts)
    if len(names) < 2:
        return Model(names, np.zeros((BUCKETS, len(names))), np.zeros(len(names)))
    held = text_frequencies(known.select("text"))
    idf = np.log((held[-1] + 1) / (held[:-1] + 1))
    number = {name: k for k, name in enumerate(names)}
    sizes = known.sparkSession.createDataFrame(list(counts.items()), "lang string, n long")

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, value = zip(*(shares(t.as_py(), idf) for t in batch.column("text")), strict=True) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("lang"), pa.array([a.astype(np.int32) for a in at], pa.list_(pa.int32())),
                 pa.array([v.astype(np.float32) for v in value], pa.list_(pa.float32()))], names=["doc", "lang", "at", "value"])

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows[rows["at"].map(len) > 0].sort_values("doc")
        labels = rows["lang"].map(number)
        weights, intercept = follow_leader(list(zip(rows["at"], rows["value"], labels, strict=True)), len(names))
        sampled = np.bincount(labels, minlength=len(names)) + 1
        intercept = intercept + np.log(np.array([counts[n] for n in names]) / sampled)
        at, lang = np.nonzero(weights)
        return pd.DataFrame({"bucket": np.append(at, np.full(len(names), BUCKETS)), "lang": np.append(lang, np.arange(len(names))),
                             "weight": np.append(weights[at, lang], intercept)})

    sample = known.join(F.broadcast(sizes), "lang").where(_picked(language_rows)).select("doc", "text", "lang")
    fitted = (sample.mapInArrow(featurize, "doc long, lang string, at array<int>, value array<float>")
              .groupBy(F.lit(0).alias("all")).applyInPandas(fit, "bucket long, lang long, weight double"))
    weights = np.zeros((BUCKETS + 1, len(names)))
    for bucket, lang, weight in fitted.collect():  # one row for each weight other than zero
        weights[bucket, lang] = weight
    return Model(names, weights[:-1] * idf[:, None], weights[-1])


def predict(docs: DataFrame, language_rows: int = 2000, id_col: str = "doc_id", text_col: str = "text",
            lang_col: str = "lang") -> DataFrame:
    """The language of every text: id, held_out, lang_pred and score, the
    probability of that language.

    Only documents outside ``held_out`` with a language and a text train the
    model. Those that the weights were not fitted on set the temperature, all
    of them where there is no other. Texts that are null or hold no letter are
    ``und`` with score 0, as is everything where no language is known. Rows
    that repeat a document are scored each. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    known = rows.where(~held_out("doc") & F.col("lang").isNotNull() & F.col("text").isNotNull())
    model = train(known, language_rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [model.logits(t.as_py()) if model.languages else None for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("lang"), pa.array(values, pa.list_(pa.float64()))],
                                             names=["doc", "lang", "logits"])

    scored = rows.mapInArrow(score, f"doc {dict(docs.dtypes)[id_col]}, lang string, logits array<double>").checkpoint()
    names = F.array(*map(F.lit, model.languages)).cast("array<string>")
    own = F.get("logits", F.array_position(names, F.col("lang")).cast("int") - 1)

    def surprise(logit: Column, t: float) -> Column:
        """Negative log of the probability behind ``logit`` at temperature ``t``."""
        return F.log(F.aggregate("logits", F.lit(0.0), lambda s, x: s + F.exp((x - logit) / t)))

    sizes = scored.where(~held_out("doc") & F.col("lang").isNotNull()).groupBy("lang").agg(F.count("*").alias("n"))
    judged = scored.where(~held_out("doc") & F.col("logits").isNotNull() & own.isNotNull()).join(F.broadcast(sizes), "lang")
    losses = judged.groupBy(_picked(language_rows).alias("fitted")).agg(*(F.sum(surprise(own, t)).alias(str(k)) for k, t in enumerate(TEMPERATURES))).collect()
    loss = min(losses, key=lambda r: r["fitted"], default=None)
    temperature = min(zip(loss[1:], TEMPERATURES, strict=True))[1] if loss else 1.0
    top = F.array_max("logits")
    return scored.select(
        F.col("doc").alias(id_col), held_out("doc").alias("held_out"),
        F.coalesce(F.get(names, F.array_position("logits", top).cast("int") - 1), F.lit(UNKNOWN)).alias("lang_pred"),
        F.coalesce(F.exp(-surprise(top, temperature)), F.lit(0.0)).alias("score"))
