"""Near-duplicate vectors by navigable small-world graphs.

Vectors are dealt into shards, and each shard gets a hierarchical navigable
small-world graph. Every vector is looked up in every shard. The beam of a
graph is widened until it finds probes at just the least cosine that counts,
and that of a query until its results reach below that cosine. Each pair found
is then measured in double precision.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.operators.components import connected_components, spanning_stars

#: Vectors in a shard and in a block of queries at most; shards at least.
SHARD_ROWS, QUERY_ROWS, LEAST_SHARDS = 100_000, 25_000, 4
#: Share of audit probes that a graph must find.
RECALL = 0.995
#: Numbers that a search gathers at once at most, unless a single query needs more.
GATHERED = 4_000_000


class SmallWorld:
    """A graph over unit vectors, searched for many queries at once.

    Layer k holds the first ``n / 16**k`` vectors; the smallest layer is
    compared whole and hands its best down.
    """

    def __init__(self, x: np.ndarray, links: int = 16, beam: int = 48):
        self.n, self.links, self.layers = len(x), links, []
        self.hold(x)
        sizes = [self.n]
        while sizes[-1] > 256:
            sizes.append(sizes[-1] // 16)
        self.top = sizes.pop()
        for size in reversed(sizes):
            self._add_layer(size, beam)
        self.beam, self.whole = beam, False

    def hold(self, x: np.ndarray | None) -> None:
        """Set the vectors of the graph, or let go of them to store it."""
        self.x = None if x is None else np.vstack([x, np.zeros((1, x.shape[1]))], dtype=np.float32, casting="same_kind")  # the last stands for "none"

    def _add_layer(self, size: int, beam: int) -> None:
        layer = np.full((size, 2 * self.links), self.n, dtype=np.int32)
        at = min(size, 256)
        self._link(layer, np.arange(at), np.empty((at, 0), np.int32))
        while at < size:
            new = np.arange(at, min(size, at + min(at, 512)))
            self._link(layer, new, self._search(self.x[new], beam, [*self.layers, layer[:at]])[0])
            at = new[-1] + 1
        self.layers.append(layer)

    def _link(self, layer: np.ndarray, new: np.ndarray, found: np.ndarray) -> None:
        """Link new vectors to those found and to each other, both ways."""
        near = self.x[new] @ self.x[new].T
        np.fill_diagonal(near, -2)
        own = new[np.argsort(-near, axis=1)[:, :self.links]]
        layer[new, :self.links] = self._spread(new, np.hstack([found, own]).astype(np.int32), self.links)
        source = np.repeat(new, self.links)
        target = layer[new, :self.links].ravel()
        keep = target < self.n
        source, target = source[keep], target[keep]
        order = np.lexsort((-np.einsum("ij,ij->i", self.x[source], self.x[target]), target))
        source, target = source[order], target[order]
        changed, first, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, count)
        back = np.full((len(changed), 2 * self.links), self.n, dtype=np.int32)
        fits = place < 2 * self.links
        back[np.repeat(np.arange(len(changed)), count)[fits], place[fits]] = source[fits]
        layer[changed] = self._spread(changed, np.hstack([layer[changed], back]), 2 * self.links)

    def _spread(self, of: np.ndarray, found: np.ndarray, keep: int) -> np.ndarray:
        """The closest of those found that are closer to the vector than to any
        chosen before, so that links lead in all directions; then the others."""
        out = np.full((len(of), keep), self.n, dtype=np.int32)
        for a in range(0, len(of), 256):
            ids = np.sort(found[a:a + 256], axis=1)
            ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = self.n
            ids[ids == of[a:a + 256, None]] = self.n
            v = self.x[ids]
            near = np.where(ids < self.n, np.einsum("qd,qkd->qk", self.x[of[a:a + 256]], v), -2)
            order = np.argsort(-near, axis=1)
            ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
            v = np.take_along_axis(v, order[:, :, None], 1)
            between = v @ v.transpose(0, 2, 1)
            chosen = np.zeros(ids.shape, dtype=bool)
            for k in range(ids.shape[1]):
                chosen[:, k] = ~(chosen[:, :k] & (between[:, k, :k] >= near[:, k, None])).any(axis=1)
            rank = np.argsort(~chosen | (ids == self.n), axis=1, kind="stable")[:, :keep]
            out[a:a + 256, :rank.shape[1]] = np.take_along_axis(ids, rank, 1)
        return out

    def _search(self, q: np.ndarray, beam: int, layers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        top = min(self.top, len(layers[0])) if layers else self.top
        near = q @ self.x[:top].T
        ids = np.argsort(-near, axis=1)[:, :16].astype(np.int32)
        near = np.take_along_axis(near, ids, 1)
        for k, layer in enumerate(layers):
            ids, near = self._walk(q, ids, near, layer, beam if k == len(layers) - 1 else 16)
        return ids, near

    def _walk(self, q: np.ndarray, ids: np.ndarray, near: np.ndarray, layer: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        count, none, step = len(q), self.n, max(4, beam // 16)
        seen = np.zeros((count, len(layer) + 1), dtype=bool)
        seen[:, -1] = True
        rows = np.arange(count)[:, None]
        spot = lambda i: np.minimum(i, len(layer))
        seen[rows, spot(ids)] = True
        pad = max(0, beam - ids.shape[1])
        ids = np.pad(ids, ((0, 0), (0, pad)), constant_values=none)
        near = np.pad(near, ((0, 0), (0, pad)), constant_values=-2)
        done, active = ids == none, np.arange(count)
        while len(active):
            turn = np.argsort(done[active], axis=1, kind="stable")[:, :step]
            act = active[:, None]
            opened = np.where(done[act, turn], none, ids[act, turn])
            done[act, turn] = True
            padded = layer[np.minimum(opened, len(layer) - 1)]
            padded[opened == none] = none
            new = np.sort(padded.reshape(len(active), -1), axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = none
            new[seen[act, spot(new)]] = none
            seen[act, spot(new)] = True
            gain = np.empty(new.shape, dtype=np.float32)
            part = max(1, GATHERED // (new.shape[1] * q.shape[1]))
            for a in range(0, len(active), part):
                gain[a:a + part] = np.einsum("qd,qkd->qk", q[active[a:a + part]], self.x[new[a:a + part]])
            gain[new == none] = -2
            all_near = np.hstack([near[active], gain])
            order = np.argsort(-all_near, axis=1)[:, :ids.shape[1]]
            near[active] = np.take_along_axis(all_near, order, 1)
            ids[active] = np.take_along_axis(np.hstack([ids[active], new]), order, 1)
            done[active] = np.take_along_axis(np.hstack([done[active], new == none]), order, 1)
            active = active[~done[active].all(axis=1)]
        return ids, near

    def search(self, q: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``beam`` closest vectors found, best first."""
        if not self.layers:
            near = q @ self.x[:self.n].T
            ids = np.argsort(-near, axis=1)[:, :beam]
            return ids, np.take_along_axis(near, ids, 1)
        return self._search(q, beam, self.layers)

    def audit(self, cosine: float, probes: int = 1000) -> float:
        """Widen the beam until probes at ``cosine`` from known vectors find
        these, and return their share. If a beam of an eighth of the graph still
        misses too many, all queries are compared with the whole graph."""
        random = np.random.default_rng(5)
        known = random.integers(0, self.n, probes)
        side = random.standard_normal((probes, self.x.shape[1])).astype(np.float32)
        side -= np.einsum("ij,ij->i", side, self.x[known])[:, None] * self.x[known]
        side /= np.maximum(np.linalg.norm(side, axis=1, keepdims=True), 1e-12)
        probe = cosine * self.x[known] + (1 - cosine ** 2) ** 0.5 * side
        while True:
            met = np.zeros(probes, dtype=bool)
            for a in range(0, probes, 256):
                for rows, ids in self.hits(probe[a:a + 256], cosine - 1e-3):
                    met[a + rows[ids == known[a + rows]]] = True
            recall = met.mean()
            if recall >= RECALL or self.whole:
                return recall
            self.whole = 8 * self.beam >= self.n
            self.beam *= 2

    def _compare(self, q: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """What ``hits`` gives, by comparing all vectors."""
        part = max(1, GATHERED // self.n)
        for a in range(0, len(q), part):
            r, ids = np.nonzero(q[a:a + part] @ self.x[:self.n].T >= cosine)
            yield r + a, ids

    def within(self, q: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``q`` and ids of vectors at least that close, all at once."""
        rows, found = zip((np.zeros(0, int), np.zeros(0, int)), *self.hits(q, cosine), strict=True)
        return np.concatenate(rows), np.concatenate(found)

    def hits(self, q: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows of ``q`` and ids of vectors at least that close, in parts, for
        every query with a beam wide enough to reach below ``cosine``.

        Queries in a crowd, whose wider beam would follow as many links as there
        are vectors, are compared with all of them, which is faster and misses
        none.
        """
        if self.whole:
            yield from self._compare(q, cosine)
            return
        left, beam = np.arange(len(q)), self.beam
        while len(left):
            ids, near = self.search(q[left], min(beam, self.n))
            full = (near[:, -1] >= cosine) & (beam < self.n)
            r, c = np.nonzero((near >= cosine) & ~full[:, None])
            yield left[r], ids[r, c]
            left, beam = left[full], beam * 4
            if 2 * self.links * beam >= self.n:
                for r, ids in self._compare(q[left], cosine):
                    yield left[r], ids
                return

    def links_of(self, q: np.ndarray, unit: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``hits`` of a cosine of at least ``cosine`` in double precision.
        ``unit`` holds the vectors of the graph. Few are gathered at once, as a
        crowd has as many hits as pairs."""
        part = max(1, GATHERED // (4 * q.shape[1]))
        for rows, found in self.hits(q.astype(np.float32), cosine - 1e-4):
            for a in range(0, len(rows), part):
                r, ids = rows[a:a + part], found[a:a + part]
                true = np.einsum("ij,ij->i", q[r], unit[ids]) >= cosine
                yield r[true], ids[true]


def _units(table: pa.Table, dim: int) -> np.ndarray:
    x = np.asarray(table.column("embedding").combine_chunks().flatten(), dtype=np.float64).reshape(-1, dim)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that no square overflows
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def near_duplicate_vectors(rows: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``cosine``.

    Returns for each row of ``rows``: vec_id, n_links (other vectors linked
    directly), component_id (the smallest vec_id reachable) and kept (whether
    that is the vector itself). Vectors that are null, empty or zero, or that
    hold null or non-finite components, link with nothing; nor do vectors of
    different lengths. Rows that repeat a vec_id count as one vector, the
    greatest of them; a null vec_id has no links and a null component. Other
    columns are not read.

    Equal vectors are one vertex with a count. Tasks work on one shard and one
    block of queries and return counts and the links that span their groups,
    never all pairs.
    """
    given = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    sound = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = given.where(sound & F.exists("embedding", lambda v: v != 0) & F.col("vec_id").isNotNull())
    single = usable.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    classes = single.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).select(
        "id", "copies", "embedding", F.size("embedding").alias("dim")).checkpoint()
    total = classes.count()
    shards, blocks = max(LEAST_SHARDS, -(-total // SHARD_ROWS)), max(1, -(-total // QUERY_ROWS))
    dealt = classes.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))

    def build(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        dim, shard = group.column("dim")[0].as_py(), group.column("shard")[0].as_py()
        unit = _units(group, dim)
        unit = unit[order := np.random.default_rng(3).permutation(len(unit))]
        graph = SmallWorld(unit)
        graph.audit(cosine)
        graph.hold(None)
        data = (graph, unit, group.column("id").to_numpy()[order], group.column("copies").to_numpy()[order])
        return pa.table({"dim": pa.array([dim], pa.int32()), "shard": pa.array([shard], pa.int64()), "graph": [pickle.dumps(data, 5)]})

    graphs = dealt.groupBy("dim", "shard").applyInArrow(build, "dim int, shard long, graph binary").checkpoint()

    def look_up(store: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(store) or not len(queries):
            return pa.table({"id": pa.array([], pa.int64()), "n": pa.array([], pa.int64()), "root": pa.array([], pa.int64())})
        graph, unit, known, copies = pickle.loads(store.column("graph")[0].as_py())
        graph.hold(unit)
        ids, q = queries.column("id").to_numpy(), _units(queries, queries.column("dim")[0].as_py())
        n, src, dst = np.zeros(len(ids), dtype=np.int64), [], []
        for at in range(0, len(ids), 256):
            near, to = [], []
            for r, found in graph.links_of(q[at:at + 256], unit, cosine):
                other = ids[at + r] != known[found]
                r, found = r[other], found[other]
                np.add.at(n, at + r, copies[found])
                stars = spanning_stars(ids[at + r].tolist(), known[found].tolist())
                near += stars.keys()
                to += stars.values()
            stars = spanning_stars(near, to)
            src += stars.keys()
            dst += stars.values()
            if len(src) > 1_000_000:  # forget repeated links before they pile up
                stars = spanning_stars(src, dst)
                src, dst = list(stars.keys()), list(stars.values())
        stars = spanning_stars(src, dst)
        count = dict(zip(ids.tolist(), n.tolist(), strict=True))
        out = [(i, count.get(i, 0), root) for i, root in stars.items()]
        return pa.table({k: pa.array(c, pa.int64()) for k, c in zip(("id", "n", "root"), zip(*out, strict=True) if out else ((), (), ()), strict=True)})

    every = lambda column, k: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(k - 1).cast("long"))).alias(column)
    queries = classes.select("id", "dim", "embedding", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).alias("block"), every("shard", shards))
    found = (graphs.select("*", every("block", blocks)).groupBy("dim", "shard", "block")
             .cogroup(queries.groupBy("dim", "shard", "block"))
             .applyInArrow(look_up, "id long, n long, root long").checkpoint())
    groups = connected_components(found.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    linked = found.groupBy("id").agg(F.sum("n").alias("n"))
    per_class = (classes.join(linked, "id", "left").join(groups, "id", "left").select(
        "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("found")))
    per_vector = single.join(per_class, "embedding").select("vec_id", "n_links", "found")
    out = given.select("vec_id").join(per_vector, "vec_id", "left")
    component = F.coalesce("found", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                      F.col("vec_id").eqNullSafe(component).alias("kept"))
