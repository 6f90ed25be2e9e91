"""Clusters of vectors against a plain computation of every distance."""

import hashlib
import math

import numpy as np
import pytest

from faultline.llm import centroids
from faultline.sources.tables import read_table


def plain(rows, k, rounds, dim=64):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dim and all(x is not None and math.isfinite(x) and abs(x) < 2**19 for x in v)]
    kept.sort(key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    if not kept:
        return []
    x = np.array([v for _, v in kept], dtype=np.int64)
    centres = x[:k].copy()
    for last in [False] * rounds + [True]:
        distance = ((x[:, None, :] - centres[None]) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        if not last:
            for c in set(cluster.tolist()):
                centres[c] = x[cluster == c].sum(axis=0) // (cluster == c).sum()
    near = distance.min(axis=1)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    return [(i, c, d, near[cluster == c].sum(), near.sum(), digest[c]) for (i, _), c, d in zip(kept, cluster.tolist(), near.tolist(), strict=True)]


def same(found, expected):
    key = lambda r: (r[0] is None, r[0] or 0, tuple(r[1:]))
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected, key=key)


def test_a_stored_table(spark, data_dir):
    rows = read_table(spark, str(data_dir / "sf0.01"), "embeddings")
    same(centroids.centroid_clusters(rows), plain(rows.select("vec_id", "embedding").collect(), 40, 5))


def test_odd_vectors(spark):
    random = np.random.default_rng(1)
    rows = [(i, (random.normal(size=64) * 10.0 ** random.integers(-3, 4)).tolist()) for i in range(300)]
    rows += [(400 + i, rows[0][1]) for i in range(100)] + [rows[5], (None, rows[6][1])]
    rows += [(600, None), (601, []), (602, [0.0] * 64), (603, [1.0] * 63), (604, [None] + [1.0] * 63), (605, [math.nan] * 64),
             (606, [math.inf] * 64), (607, [1e300] * 64), (608, [5e5] * 64), (609, [-5e5] * 64)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster string")
    same(centroids.centroid_clusters(table), plain(rows, 40, 5))


@pytest.mark.parametrize("n", [0, 1, 3])
def test_fewer_vectors_than_clusters(spark, n):
    rows = [(i, [float(i)] * 64) for i in range(n)]
    same(centroids.centroid_clusters(spark.createDataFrame(rows, "vec_id long, embedding array<float>")), plain(rows, 40, 5))


def test_the_filter_rules_out_most_centroids(spark, data_dir):
    rows = read_table(spark, str(data_dir / "sf0.01"), "embeddings").collect()
    x = np.floor(256 * np.array([r["embedding"] for r in rows])).astype(np.int64)
    _, spread, axes = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)
    axes = centroids.leading_axes(axes.T, spread ** 2 / (spread ** 2).sum())
    cluster, distance, computed = centroids.nearest(x, centroids.rotate(x, axes), x[:40], centroids.rotate(x[:40], axes))
    plain_distance = ((x[:, None, :] - x[None, :40]) ** 2).sum(axis=2)
    assert (cluster == plain_distance.argmin(axis=1)).all() and (distance == plain_distance.min(axis=1)).all()
    assert computed < 0.5 * plain_distance.size
