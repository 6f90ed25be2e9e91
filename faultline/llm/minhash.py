"""Near-duplicate documents by circulant MinHash.

One permutation scatters the shingles over a ring, a second one ranks the
places of the ring, and shifting the ranks by one place gives the next
coordinate: two permutations make the whole signature. Bands of equal
coordinates propose groups; exact Jaccard similarity on the full shingle sets
decides each link.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.operators.components import as_int64, connected_components
from faultline.llm.words import mix, shingle_set, word_hashes

#: Places on the ring.
RING = 1 << 20
#: Shingles that one comparing task takes from each of two blocks.
BLOCK_SHINGLES = 1_000_000
#: Share of links at the threshold itself that may share no band.
MISS = 1e-6


def rows_per_band(similarity: float, bands: int) -> int:
    """The longest bands that still bring together all but ``MISS`` of the
    pairs at exactly ``similarity``."""
    return max(1, int(math.log(1 - MISS ** (1 / bands)) / math.log(similarity)))


@lru_cache(maxsize=2)
def _ranks(coordinates: int) -> np.ndarray:
    """Row p holds the ranks of places p, p+1, ... of the ring: what a shingle
    at place p contributes to each coordinate."""
    ranks = np.random.default_rng(7).permutation(RING).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[:coordinates - 1]]), coordinates)


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """The smallest rank among the shingles under each shift of the ring."""
    ranks = _ranks(coordinates)
    places = (mix(shingles ^ np.uint64(0xA0761D6478BD642F)) >> np.uint64(44)).astype(np.int64)
    out = np.full(coordinates, RING, dtype=np.uint32)
    for at in range(0, len(places), 2048):
        np.minimum(out, ranks[places[at:at + 2048]].min(axis=0), out=out)
    return out


def band_keys(sig: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each band, different for equal values in different bands."""
    value = np.arange(bands, dtype=np.uint64)
    for column in sig.reshape(bands, -1).T:
        value = mix(value * np.uint64(0xD6E8FEB86659FD93) + column)
    return as_int64(value)


def _sketch(width: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys = [], [], []
            for words in word_hashes(batch.column(1)):
                shingles = shingle_set(words, width)
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                keys.append(band_keys(signature(shingles, bands * rows), bands) if len(shingles) else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(np.cumsum([0, *map(len, keys)]), np.concatenate([*keys, np.zeros(0, np.int64)]))],
                names=["id", "n_shingles", "digest", "bands"])

    return run


def join_similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set it is joined to through links of
    ``100 * intersection >= percent * union``, all on the full sets.

    A set is compared with all others at once. Comparing goes on from the sets
    just joined, or from those still alone where they are fewer, so that a
    large group of copies takes few comparisons.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    distinct, flat = np.unique(np.concatenate(sets), return_inverse=True)
    flags = np.zeros(len(distinct), dtype=np.uint8)

    def linked(i: int) -> np.ndarray:
        own = flat[starts[i]:starts[i] + sizes[i]]
        flags[own] = 1
        both = np.add.reduceat(flags[flat], starts, dtype=np.int64)
        flags[own] = 0
        return 100 * both >= percent * (sizes + sizes[i] - both)

    label = np.full(n, -1)
    while len(alone := np.flatnonzero(label < 0)):
        label[alone[0]], front = alone[0], [alone[0]]
        while front and (left := np.flatnonzero(label < 0)).size:
            if len(left) < len(front):
                label[left] = left
                for i in left:
                    near = np.unique(label[linked(i)])
                    label[np.isin(label, near)] = near[0]
                return label
            new = np.flatnonzero(linked(front.pop()) & (label < 0))
            label[new] = alone[0]
            front += new.tolist()
    return label


def _confirm(width: int, percent: int):
    def run(group: pa.Table) -> pa.Table:
        sets = [shingle_set(w, width) for chunk in group.column("text").chunks for w in word_hashes(chunk)]
        ids = group.column("id").to_numpy()[[len(s) > 0 for s in sets]]
        sets = [s for s in sets if len(s)]
        label = join_similar(sets, percent)
        other = label != np.arange(len(ids))
        return pa.table({"src": ids[other], "dst": ids[label[other]]})

    return run


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, bands: int = 48,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents whose sets of ``words``-word shingles overlap.

    Two documents are linked if 100 times the size of the intersection is at
    least ``percent`` times the size of the union. Returns a row for each row
    of ``docs``: the id as long, n_shingles, component_id (the smallest id
    reachable over links) and kept (whether that is the document itself).

    Null and empty texts, and those of white space only, have no shingles and
    link with nothing. Rows that repeat an id count as one document with
    several texts. Rows with a null id are kept, with a null component. Other
    columns are not read.

    Equal sets are one vertex from the start. For the others, every band names
    its smallest member, and what hangs together so is a candidate group.
    Groups are compared in blocks of bounded size: a group of any size spreads
    over tasks, and only the links that span it are written.
    """
    rows = rows_per_band(percent / 100, bands)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketch = texts.mapInArrow(
        _sketch(words, bands, rows), "id long, n_shingles long, digest binary, bands array<long>").checkpoint()
    classes = (sketch.where("n_shingles > 0 AND id IS NOT NULL").groupBy("digest", "n_shingles", "bands")
               .agg(F.min("id").alias("first")))

    keyed = classes.select("first", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("first").alias("least"), F.max("first").alias("most")).where("least < most")
    near = keyed.join(shared, "key").where("first <> least").select(F.col("first").alias("src"), F.col("least").alias("dst"))
    groups = connected_components(near)

    member = classes.groupBy(F.col("first").alias("id")).agg(F.sum("n_shingles").alias("n_shingles")).join(groups, "id")
    blocks = member.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    member = (member.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("id", "component", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")))
    links = (texts.join(member, "id").groupBy("component", "a", "b")
             .applyInArrow(_confirm(words, percent), "src long, dst long"))
    joined = connected_components(links)

    first = classes.select("digest", "first").join(joined.withColumnRenamed("id", "first"), "first", "left").select(
        "digest", F.coalesce("component", "first").alias("found"))
    out = sketch.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest")).join(
        first, "digest", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("found", "id"))
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                      F.col("id").eqNullSafe(component).alias("kept"))
