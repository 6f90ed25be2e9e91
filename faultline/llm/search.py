"""Ranked search over all documents, term at a time with limited accumulators.

Every task searches the documents it holds. A query's terms are taken from the
rarest on. Each document met gets an accumulator, until a new one could no
longer reach the best scores known so far, even if it held all terms left.
From then on only the existing accumulators are updated, so that frequent
terms, which are in most documents, cost little. Scores are exact integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of query text searched for in one pass over the documents.
QUERY_BYTES = 4 << 20
#: Terms found that a task searches at once.
SHARD_POSTINGS = 4_000_000
#: Term characters in UTF-8, with A-Z in lower case: ASCII letters and digits, and all beyond ASCII.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8: runs of letters, digits and characters
    beyond ASCII, with A-Z in lower case."""
    return (text or b"").translate(_FOLD).split()


def term_weight(documents: int, holding: int) -> int:
    """How much a term says that ``holding`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impact(tf: np.ndarray, size: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What each occurrence count adds to a score, before the term's weight, in
    documents of ``size`` terms; ``total`` are the terms of all documents."""
    spread = 50 + 50 * size * documents // total
    return 1_000_000_000 * tf // (1000 * tf + 20 * spread)


class Shard:
    """Some documents, by term."""

    def __init__(self, documents: int, term: np.ndarray, document: np.ndarray, impacts: np.ndarray, vocabulary: int):
        order = np.lexsort((document, term))
        self.documents, self.document, self.impacts = documents, document[order], impacts[order]
        self.starts = np.searchsorted(term[order], np.arange(vocabulary + 1))

    def search(self, query: list[tuple[int, int]], best: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores, among them the ``best`` highest and all that
        equal the last of those. ``query`` has terms and weights, rarest first."""
        lists = [(w, slice(self.starts[t], self.starts[t + 1])) for t, w in query if self.starts[t] < self.starts[t + 1]]
        left = np.cumsum([0, *(w * int(self.impacts[s].max()) for w, s in reversed(lists))])[::-1]
        score, open_ones = np.zeros(self.documents, dtype=np.int64), None
        for (weight, part), more in zip(lists, left[1:].tolist(), strict=True):
            document, gain = self.document[part], weight * self.impacts[part]
            if open_ones is None:
                score[document] += gain
                held = np.flatnonzero(score)
                if len(held) >= best and np.partition(score[held], -best)[-best] > more:
                    open_ones = held
            else:
                at = np.minimum(np.searchsorted(document, open_ones), len(document) - 1)
                score[open_ones] += np.where(document[at] == open_ones, gain[at], 0)
        held = np.flatnonzero(score)
        if len(held) > best:
            held = held[score[held] >= np.partition(score[held], -best)[-best]]
        return held, score[held]


def _top(found: DataFrame, best: int) -> DataFrame:
    """``found`` (item, doc, score) with ``rank``, the ``best`` of each item.
    Items are first cut down in parts, so that no task gets all of one."""
    parts = math.isqrt(found.sparkSession.sparkContext.defaultParallelism) + 1
    order = [F.desc("score"), F.asc("doc")]
    part = F.pmod(F.xxhash64("doc"), F.lit(parts))
    cut = found.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("item", "part").orderBy(*order)))
    return cut.where(F.col("rank") <= best).withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(
        F.col("rank") <= best)


def _search(docs: DataFrame, queries: dict[int, set[bytes]], best: int) -> DataFrame:
    """The best documents of (doc, text) for a bounded set of queries."""
    names = sorted(set().union(*queries.values()))
    number = {t: k for k, t in enumerate(names)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, counts, ends = [], [], [], [0]
            for text in batch.column(1):
                words = terms(text.as_py())
                term, tf = np.unique(np.array([number[w] for w in words if w in number], dtype=np.int32), return_counts=True)
                sizes.append(len(words))
                found.append(term)
                counts.append(tf)
                ends.append(ends[-1] + len(term))
            join = lambda parts: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *parts]).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), join(found), join(counts)],
                                             names=["doc", "size", "terms", "counts"])

    counted = docs.mapInArrow(count, "doc long, size long, terms array<int>, counts array<int>").checkpoint()
    documents, total = counted.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # as many as the queries have
    weighted = {item: sorted(((number[t], term_weight(documents, holding[number[t]])) for t in own if number[t] in holding),
                             key=lambda q: (holding[q[0]], q[0])) for item, own in queries.items()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, postings = [], 0
        for batch in batches:
            waiting.append(batch)
            postings += len(batch.column(2).flatten())
            if postings >= SHARD_POSTINGS:
                yield answer(pa.Table.from_batches(waiting).combine_chunks())
                waiting, postings = [], 0
        if waiting:
            yield answer(pa.Table.from_batches(waiting).combine_chunks())

    def answer(table: pa.Table) -> pa.RecordBatch:
        batch = table.to_batches()[0] if len(table) else pa.RecordBatch.from_pylist([], schema=table.schema)
        held = np.diff(batch.column(2).offsets.to_numpy())
        term, tf = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3))
        document, size = np.repeat(np.arange(len(held)), held), np.repeat(batch.column(1).to_numpy(), held)
        shard = Shard(len(held), term, document, impact(tf, size, documents, max(1, total)), len(names))
        items, found, scores = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for item, query in weighted.items():
            which, score = shard.search(query, best)
            items += [item] * len(which)
            found.append(which)
            scores.append(score)
        return pa.RecordBatch.from_arrays([pa.array(items, pa.int32()), batch.column(0).take(pa.array(np.concatenate(found))), pa.array(np.concatenate(scores))],
                                          names=["item", "doc", "score"]) if items else pa.RecordBatch.from_pylist([], schema=_NONE)

    return _top(counted.where("size(terms) > 0").mapInArrow(search, "item int, doc long, score long"), best)


_NONE = pa.schema([("item", pa.int32()), ("doc", pa.int64()), ("score", pa.int64())])


def ranked_documents(docs: DataFrame, items: DataFrame, best: int = 50, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``best`` documents for each item: item id, rank from 1, document id
    and score, without documents that score 0.

    A document's score sums over the item's terms, each once, the term's
    weight times the impact of its occurrences. Equal scores rank by document
    id. Texts that are null or hold no term are not among the documents
    counted and match nothing. Rows that repeat a document are documents of
    their own; rows that repeat an item are one item with the terms of all.
    Other columns are not read.

    Items are searched for in blocks of about ``QUERY_BYTES`` of text, each in
    one pass over the documents.
    """
    spark, kind = docs.sparkSession, dict(items.dtypes)[item_col]
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("binary").alias("text"))
    asked = items.select(F.col(item_col).alias("id"), F.col(item_text_col).cast("binary").alias("text"))
    blocks = 1 + (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_BYTES
    out = spark.createDataFrame([], f"id {kind}, rank int, doc long, score long")
    for block in range(blocks):
        own: dict[object, set[bytes]] = {}
        for row in asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect():
            own.setdefault(row["id"], set()).update(terms(row["text"]))
        if any(own.values()):
            numbers = spark.createDataFrame(list(enumerate(own)), f"item int, id {kind}")
            found = _search(texts, dict(enumerate(own.values())), best)
            out = out.unionByName(found.join(F.broadcast(numbers), "item").select("id", "rank", "doc", "score"))
    return out.select(F.col("id").alias(item_col), "rank", F.col("doc").alias(id_col), "score")
