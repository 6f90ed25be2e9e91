"""Byte-pair encoding as a streaming transducer, and decoding.

How far a merge on the right can reach to the left is bounded by the merge
list. Once that many bytes have followed a token, it is final: a word of any
length is encoded in a window of constant size. Decoding turns ids into bytes
and bytes into text piece by piece, holding back only unfinished characters.
"""

from __future__ import annotations

import codecs
import hashlib
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.tokens import TextEncoder, byte_letters


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """Bytes behind a token after which nothing can change it.

    Whether a merge happens depends on what follows only if an earlier merge of
    the list may take its right part away, or leave it. That merge starts with
    the same letters and may depend on a still earlier one in the same way. The
    bound is the length of the longest such chain.
    """
    by_start: dict[str, int] = {}  # longest chain of merges whose left part starts so
    by_left: dict[str, int] = {}
    longest = 0
    for left, right in merges:
        behind = max([by_start.get(right, 0), *(by_left.get(right[:k], 0) for k in range(1, len(right)))])
        reach = len(left) + len(right) + behind
        longest = max(longest, reach)
        by_left[left] = max(by_left.get(left, 0), reach)
        for k in range(1, len(left) + 1):
            if by_start.get(left[:k], 0) < reach:
                by_start[left[:k]] = reach
    return longest


#: Letters from which on a heap finds the next merge faster than a scan.
LONG_WORD = 100


class Transducer(TextEncoder):
    """Encodes as the tokenizer file says, with merges of its own."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.start = {c: vocab[c] for c in byte_letters() if c in vocab}
        self.rank = {(vocab[a], vocab[b]): k for k, (a, b) in enumerate(merges)}
        self.result = [vocab[a + b] for a, b in merges]
        self.size = {i: len(t) for t, i in vocab.items()}
        self.lookahead = sufficient_lookahead(merges)
        super().__init__(path)

    def merge(self, parts: list[int]) -> list[int]:
        """Apply the earliest merge of the list that fits, from the left, until none does."""
        if len(parts) >= LONG_WORD:
            return self._merge_long(parts)
        rank, never = self.rank, len(self.result)
        ranks = [rank.get(p, never) for p in zip(parts, parts[1:], strict=False)]
        while ranks and (best := min(ranks)) < never:
            k, new = ranks.index(best), self.result[best]
            parts[k:k + 2] = [new]
            del ranks[k]
            if k:
                ranks[k - 1] = rank.get((parts[k - 1], new), never)
            if k < len(ranks):
                ranks[k] = rank.get((new, parts[k + 1]), never)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same in about linear time. Merged parts stay as None, so that
        places keep their order, and the parts beside them are linked."""
        rank, n = self.rank, len(parts)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        waiting = [(rank[p], k) for k, p in enumerate(zip(parts, parts[1:], strict=False)) if p in rank]
        heapify(waiting)
        while waiting:
            best, k = heappop(waiting)
            right = after[k]
            if parts[k] is None or right == n or rank.get((parts[k], parts[right])) != best:
                continue  # an earlier merge has taken one of the two
            parts[k], parts[right] = self.result[best], None
            after[k] = after[right]
            if after[k] < n:
                before[after[k]] = k
                if (new := rank.get((parts[k], parts[after[k]]))) is not None:
                    heappush(waiting, (new, k))
            if before[k] >= 0 and (new := rank.get((parts[before[k]], parts[k]))) is not None:
                heappush(waiting, (new, before[k]))
        return [p for p in parts if p is not None]

    def word_tokens(self, letters: str) -> Iterator[int]:
        """Tokens of one word, each as soon as it is final."""
        window = 2 * self.lookahead
        at = 0
        while len(letters) - at > window:
            end = at
            for token in self.merge([self.start[c] for c in letters[at:at + window]]):
                if end + self.size[token] > at + window - self.lookahead:
                    break
                yield token
                end += self.size[token]
            at = end
        yield from self.merge([self.start[c] for c in letters[at:]])

    def _merged(self, letters: str) -> bytes:
        as_bytes = self.as_bytes
        return b"".join([as_bytes[t] for t in self.word_tokens(letters)])


class Decoder:
    """Turns ids into text piece by piece."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte_of = {c: b for b, c in enumerate(byte_letters())}
        self.piece = {i: bytes(map(byte_of.__getitem__, t)) for t, i in spec["model"]["vocab"].items()}
        self.piece |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}

    def decode(self, ids: Iterable[np.ndarray]) -> Iterator[str]:
        """The text of the arrays of ids in order. Bytes that are no UTF-8 give
        U+FFFD; ids outside the vocabulary are an error."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for part in ids:
            yield state.decode(b"".join(map(self.piece.__getitem__, part.tolist())))
        yield state.decode(b"", final=True)


@lru_cache(maxsize=2)
def transducer(path: str) -> Transducer:
    return Transducer(path)


@lru_cache(maxsize=2)
def decoder(path: str) -> Decoder:
    return Decoder(path)


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of each document and its token ids as little-endian unsigned
    32-bit integers; none for a null or empty text. Other columns are not read."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = transducer(tokenizer).encode
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = pa.array([encode(t.as_py()) for t in part.column(1)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), ids], names=["id", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, "id long, ids binary")


def round_trip(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text: the id, n_tokens, ids_sha256 (of the
    decimal ids, joined by commas) and decoded_sha256 (of the text in UTF-8).
    A null text counts as empty. Other columns are not read."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        back = decoder(tokenizer)
        decimal = list(map(str, range(1 + max(back.piece))))
        for batch in batches:
            counts, of_ids, of_text = [], [], []
            for value in batch.column(1):
                ids = np.frombuffer(value.as_py(), dtype="<u4")
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(",".join(map(decimal.__getitem__, ids.tolist())).encode()).hexdigest())
                digest = hashlib.sha256()
                for text in back.decode(ids[at:at + 65536] for at in range(0, len(ids), 65536)):
                    digest.update(text.encode())
                of_text.append(digest.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                names=["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encode_texts(docs, tokenizer, id_col, text_col).mapInArrow(
        run, "id long, n_tokens long, ids_sha256 string, decoded_sha256 string").withColumnRenamed("id", id_col)
