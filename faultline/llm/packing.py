"""Packing documents into token sequences of a fixed size.

The plan is made over the histogram of lengths, which has at most one row for
each length up to the capacity, however many documents there are. Documents
then take the planned slots by their rank among the pieces of equal length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.tokens import KEPT_STRETCHES, text_encoder

#: About how many pieces of one length are ranked together.
RANKED_TOGETHER = 20_000
PIECE_SCHEMA = "id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text", kept: int = KEPT_STRETCHES) -> DataFrame:
    """The ids of every text with ``end_id`` behind them, as little-endian
    unsigned 32-bit integers.

    A document of more than ``capacity`` ids is cut into pieces of that size,
    of which only the first may be shorter. A null or empty text is the end id
    alone. Other columns are not read. Each Python worker holds the ids of
    ``kept`` stretches of text at most.
    """
    end = np.uint32(end_id).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, kept)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.encode(text.as_py()) + end
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)] if total > capacity else [0, total]
                rows += [(doc, k, a, b - a, ids[4 * a:4 * b]) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                names=["id", "piece", "start", "length", "ids"]) if rows else pa.RecordBatch.from_pylist([], schema=_ARROW)

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        encode, PIECE_SCHEMA)


_ARROW = pa.schema([("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])


def plan_slots(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Best fit over counts: where the pieces of each length go.

    A sequence starts with the longest piece left and takes the longest that
    still fits until none does; the same filling is repeated as often as the
    counts allow. Each row gives, for ``length``, the first ``rank`` it holds
    for, how many pieces a sequence takes (``each``), the first sequence and
    the offset there.
    """
    left = {k: v for k, v in counts.items() if v > 0}
    if any(not 0 < k <= capacity for k in left):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    lengths, taken, sequence, rows = sorted(left), dict.fromkeys(left, 0), 0, []
    while lengths:
        space, filling, top = capacity, [], len(lengths)
        while top := bisect_right(lengths, space, 0, top):
            length = lengths[top - 1]
            each = min(space // length, left[length])
            filling.append((length, each, capacity - space))
            space -= length * each
            top -= 1
        times = min(left[length] // each for length, each, _ in filling)
        for length, each, offset in filling:
            rows.append((length, taken[length], each, sequence, offset))
            taken[length] += each * times
            left[length] -= each * times
            if not left[length]:
                lengths.pop(bisect_right(lengths, length) - 1)
        sequence += times
    return pd.DataFrame(rows, columns=["length", "rank", "each", "sequence", "offset"], dtype="int64").sort_values(
        ["length", "rank"], ignore_index=True)


def pack(pieces: DataFrame, capacity: int = 2048, order: tuple[str, ...] = ("id", "piece")) -> DataFrame:
    """``pieces`` with sequence_id and offset, by their column ``length``.

    Pieces of a sequence lie behind one another without gaps. ``order`` names
    columns that tell pieces apart; equal rows may change places. The pieces
    are read twice, so they should be stored or cheap. Lengths outside 1 to
    ``capacity`` are an error.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most capacity rows
    plan = plan_slots(counts, capacity)
    blocks = F.lit([1 + counts.get(length, 0) // RANKED_TOGETHER for length in range(capacity + 1)])
    blocked = pieces.withColumn("_block", F.pmod(F.xxhash64(*order), F.get(blocks, F.col("length").cast("int"))))
    before = (blocked.groupBy("length", "_block").count()
              .withColumn("_before", F.sum("count").over(Window.partitionBy("length").orderBy("_block")) - F.col("count"))
              .drop("count"))
    ranked = (blocked.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_block").orderBy(*order)))
              .join(before, ["length", "_block"])
              .withColumn("_rank", F.col("_rank") + F.col("_before") - 1))
    keys = (plan["length"].to_numpy() << 44) + plan["rank"].to_numpy()
    first, each, sequence, offset = (plan[c].to_numpy() for c in ("rank", "each", "sequence", "offset"))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            length, rank = frame["length"].to_numpy(), frame["_rank"].to_numpy()
            row = np.searchsorted(keys, (length << 44) + rank, side="right") - 1
            turn, place_in = np.divmod(rank - first[row], each[row])
            frame["sequence_id"], frame["offset"] = sequence[row] + turn, offset[row] + place_in * length
            yield frame[names]

    names = [*pieces.columns, "sequence_id", "offset"]
    schema = ", ".join([*(f"`{k}` {t}" for k, t in pieces.dtypes), "sequence_id long, offset long"])
    return ranked.select(*pieces.columns, "_rank").mapInPandas(place, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text", kept: int = KEPT_STRETCHES) -> DataFrame:
    """Where each piece of each document goes: the id, piece, start (ids of the
    document before it), length, ids_crc32, sequence_id and offset.

    Ids are encoded once; the checkpoint holds their checksums only, so that
    the ids themselves are never shuffled. ``token_pieces`` gives them for the
    sequences that a reader asks for.
    """
    pieces = token_pieces(docs, tokenizer, capacity, end_id, id_col, text_col, kept).select(
        "id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")).checkpoint()
    return pack(pieces, capacity, ("id", "piece", "ids_crc32")).withColumnRenamed("id", id_col)


def sequences(placed: DataFrame) -> DataFrame:
    """The ids of each sequence of ``placed`` (pieces with ids that ``pack`` has
    placed): sequence_id, its documents in order and the ids as binary."""
    part = F.struct("offset", "id", "ids")
    parts = F.array_sort(F.collect_list(part))  # of one sequence: at most its capacity
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.col("parts.id").alias("ids_of_documents"),
        F.aggregate("parts.ids", F.lit(b""), lambda a, x: F.concat(a, x)).alias("ids"))


def checksum(ids: bytes) -> int:
    """The checksum in ``ids_crc32``."""
    return zlib.crc32(ids)
