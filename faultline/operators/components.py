"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spanning_stars(src: Iterable[int], dst: Iterable[int]) -> dict[int, int]:
    """Each vertex of the edges with the smallest vertex it is joined to."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        top = x
        while (up := root.setdefault(top, top)) != top:
            top = up
        while root[x] != top:
            root[x], x = top, root[x]
        return top

    for a, b in zip(src, dst, strict=True):
        a, b = find(a), find(b)
        if a < b:
            root[b] = a
        elif b < a:
            root[a] = b
    return {x: find(x) for x in list(root)}


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges of one task as stars: the same components with fewer edges."""
    src, dst = [], []
    for batch in batches:
        stars = spanning_stars(batch.column(0).to_pylist(), batch.column(1).to_pylist())
        src += [k for k, v in stars.items() if k != v]
        dst += [v for k, v in stars.items() if k != v]
        if len(src) > 2_000_000:  # forget repeated edges before they pile up
            stars = spanning_stars(src, dst)
            src, dst = [k for k, v in stars.items() if k != v], [v for k, v in stars.items() if k != v]
    stars = {k: v for k, v in spanning_stars(src, dst).items() if k != v}
    keys = list(stars)
    for at in range(0, len(keys), 50_000):
        part = keys[at:at + 50_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int64()), pa.array([stars[k] for k in part], pa.int64())], names=["src", "dst"])


def _tally(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """Vertices of ``edges`` (src, dst long) with the smallest vertex they reach.

    Returns (id, component) for every vertex that an edge joins to another
    one; loops and rows with nulls say nothing. Tasks first contract the edges
    they hold; then each vertex hands the smallest neighbour it knows to its
    larger neighbours and to its smaller ones in turn until all components are
    stars. Every round is checkpointed. The joins never broadcast a side, as
    either may hold all vertices.
    """
    pairs = edges.select(F.col("src").cast("long"), F.col("dst").cast("long")).where("src <> dst")
    now = pairs.mapInArrow(_contract, "src long, dst long").checkpoint()
    before, tally = None, _tally(now)
    while tally[0] and tally != before:
        both = now.unionByName(now.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.min("dst").alias("m")).select("src", F.least("src", "m").alias("m"))
        large = both.join(least.hint("merge"), "src").where("dst > src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        large = large.where("src <> dst").distinct()
        least = large.groupBy("src").agg(F.min("dst").alias("m"))
        small = large.join(least.hint("merge"), "src").where("dst <> m").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        now = least.withColumnRenamed("m", "dst").unionByName(small).distinct().checkpoint()
        before, tally = tally, _tally(now)
    roots = now.select(F.col("dst").alias("id"), F.col("dst").alias("component")).distinct()
    return now.select(F.col("src").alias("id"), F.col("dst").alias("component")).unionByName(roots)


def as_int64(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as signed integers, which Spark can hold."""
    return x.view(np.int64)
