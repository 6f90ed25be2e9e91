"""Token ids in length-delimited binary files with an offset index.

A file starts with the bytes ``TOKS`` and one byte for the width of an id.
Each record is framed by its length (8 bytes), the masked CRC-32 of those
bytes, the ids and their masked CRC-32, all little-endian. The index, a
Parquet table, gives the file and position of each document, so that records
can be read in any order.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.llm.tokens import text_encoder
from faultline.session import write_parallelism

MAGIC = b"TOKS"
INDEX_SCHEMA = "id long, file string, part int, position long, n_tokens long"


def masked(data: bytes) -> int:
    """CRC-32, rotated and shifted, so that a checksum of data that holds
    checksums stays telling."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join([length, struct.pack("<I", masked(length)), payload, struct.pack("<I", masked(payload))])


def read_frame(file) -> bytes | None:
    """The next record of an open file, None at its end; damage is an error."""
    head = file.read(12)
    if not head:
        return None
    if len(head) < 12 or struct.unpack("<I", head[8:])[0] != masked(head[:8]):
        raise ValueError("damaged record length")
    size = struct.unpack("<Q", head[:8])[0]
    payload, tail = file.read(size), file.read(4)
    if len(payload) < size or len(tail) < 4 or struct.unpack("<I", tail)[0] != masked(payload):
        raise ValueError("damaged record")
    return payload


def arrow_uri(path: str) -> str:
    """A path as Spark writes it, in the form that Arrow reads: local ones with
    ``file://`` before them, and ``s3://`` for the names of Hadoop's S3 clients."""
    if re.match("s3[an]://", path):
        return f"s3{path[3:]}"
    return path if "://" in path else f"file://{path.removeprefix('file:')}"


def _open(path: str, mode: str):
    store, inner = fs.FileSystem.from_uri(arrow_uri(path))
    return store.open_input_stream(inner, buffer_size=1 << 20) if mode == "r" else store.open_output_stream(inner)


def read_at(path: str, position: int) -> np.ndarray:
    """The ids of one record, found by its place in the index."""
    store, inner = fs.FileSystem.from_uri(arrow_uri(path))
    with store.open_input_file(inner) as file:
        width = file.read(5)[4]
        file.seek(position)
        return np.frombuffer(read_frame(file), dtype=f"<u{width}")


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the ids of every text, each with ``end_id`` behind them, in
    ascending order of the ids of documents, and return the index.

    ``folder`` must be one that all executors reach. Files go to
    ``folder/data``, the index to ``folder/index``: id, file, part (the order
    of files), position and n_tokens. A task that is run again writes a file
    of a new name; only files named in the index count. Null and empty texts
    give the end id alone, null document ids come first, and rows that repeat
    an id stand side by side. Other columns are not read.
    """
    data = f"{folder.rstrip('/')}/data"
    spark = docs.sparkSession
    store = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data)
    store.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(store)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        width = 2 if max(len(encoder.as_bytes), end_id + 1) <= 1 << 16 else 4
        part = TaskContext.get().partitionId()
        path, at = f"{data}/part-{part:06d}-{uuid.uuid4().hex}.ids", len(MAGIC) + 1
        end, file = np.uint32(end_id).tobytes(), None
        try:
            for batch in batches:
                positions, counts = [], []
                for text in batch.column(1):
                    if file is None:
                        file = _open(path, "w")
                        file.write(MAGIC + bytes([width]))
                    ids = np.frombuffer(encoder.encode(text.as_py()) + end, dtype="<u4")
                    record = frame(ids.astype(f"<u{width}").tobytes())
                    file.write(record)
                    positions.append(at)
                    counts.append(len(ids))
                    at += len(record)
                n = len(counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([path] * n, pa.string()), pa.array([part] * n, pa.int32()),
                     pa.array(positions, pa.int64()), pa.array(counts, pa.int64())],
                    names=["id", "file", "part", "position", "n_tokens"])
        finally:
            if file is not None:
                file.close()

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder.rstrip('/')}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder.rstrip('/')}/index")


def read_records(index: DataFrame) -> DataFrame:
    """What the files of ``index`` hold: file, position, start (ids in all
    records before it), n_tokens and ids as little-endian unsigned 32-bit
    integers.

    Every file is read once from its start and every checksum is held against
    its data.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                with _open(path, "r") as file:
                    magic = file.read(5)
                    if magic[:4] != MAGIC:
                        raise ValueError(f"{path} holds no token records")
                    rows, size, at = [], 0, 5
                    while (payload := read_frame(file)) is not None:
                        ids = np.frombuffer(payload, dtype=f"<u{magic[4]}").astype("<u4").tobytes()
                        rows.append((path, at, start, len(ids) // 4, ids))
                        start, at, size = start + len(ids) // 4, at + len(payload) + 16, size + len(ids)
                        if size > 4 << 20:
                            yield _records(rows)
                            rows, size = [], 0
                    if rows:
                        yield _records(rows)

    files = index.groupBy("file", "part").agg(F.sum("n_tokens").alias("n"))
    # one row for each file
    files = files.withColumn("start", F.sum("n").over(Window.orderBy("part")) - F.col("n")).select("file", "start")
    # a fixed number of tasks: the names are small, what they stand for is not
    return files.repartition(write_parallelism(index.sparkSession), "file").mapInArrow(
        read, "file string, position long, start long, n_tokens long, ids binary")


def _records(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                      names=["file", "position", "start", "n_tokens", "ids"])


def record_checksums(index: DataFrame) -> DataFrame:
    """For each document of ``index``, as its files hold it: id, start,
    n_tokens and ids_crc32."""
    found = read_records(index).select("file", "position", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return index.select("id", "file", "position").join(found.hint("merge"), ["file", "position"]).select(
        "id", "start", "n_tokens", "ids_crc32")
