"""Exact k-means over whole numbers, filtered in rotated coordinates.

Vectors are rotated onto their principal components. Each keeps its leading
coordinates and the norm of the rest. For a vector x and a centroid c,

    |x - c|^2 >= |lead(x) - lead(c)|^2 + (rest(x) - rest(c))^2

so most centroids are ruled out without reading the vector. Those left are
compared on the vector itself, in integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.session import run_dir

#: Components reach up to this size: squared distances then fit into 64 bits.
LARGEST = 1 << 27
#: Share of the variance that the leading coordinates hold.
LEADING = 0.8
#: Vectors compared at a time.
ROWS = 1024


class Filter(NamedTuple):
    """Vectors as the filter sees them: leading coordinates, norm of the rest."""

    lead: np.ndarray
    rest: np.ndarray


def leading_axes(axes: np.ndarray, variance: np.ndarray) -> np.ndarray:
    """The first principal axes, as many as hold ``LEADING`` of the variance."""
    return np.linalg.qr(axes)[0][:, :1 + int(np.searchsorted(np.cumsum(np.nan_to_num(variance)), LEADING))]


def rotate(points: np.ndarray, axes: np.ndarray) -> Filter:
    """Coordinates along the orthonormal columns of ``axes`` and what they leave."""
    x = points.astype(np.float64)
    lead = x @ axes
    return Filter(lead, np.sqrt(np.maximum((x * x).sum(axis=1) - (lead * lead).sum(axis=1), 0)))


def nearest(points: np.ndarray, seen: Filter, centroids: np.ndarray, places: Filter) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each point, the first of equally near ones, its
    squared distance, and how many distances were computed in full."""
    size = (seen.lead ** 2).sum(axis=1) + seen.rest ** 2
    reach = (places.lead ** 2).sum(axis=1) + places.rest ** 2
    bound = size[:, None] + reach - 2 * (seen.lead @ places.lead.T + np.outer(seen.rest, places.rest))
    bound -= 1 + 1e-5 * (size[:, None] + reach)  # more than rounding to 32 bits can add
    likely = bound.argmin(axis=1)
    best = ((points - centroids[likely]) ** 2).sum(axis=1)
    rows, columns = np.nonzero(bound <= best[:, None])
    distance = np.full(bound.shape, np.iinfo(np.int64).max)
    distance[rows, columns] = ((points[rows] - centroids[columns]) ** 2).sum(axis=1)
    cluster = distance.argmin(axis=1)
    return cluster, distance[np.arange(len(points)), cluster], len(rows)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _assign(stored: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> Iterator:
    """For each batch of ``stored``: its ids, points, clusters and distances."""
    places, dim = rotate(centroids, axes), centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                points = _matrix(part.column(1), dim).astype(np.int64)
                seen = Filter(_matrix(part.column(2), axes.shape[1]), part.column(3).to_numpy())
                cluster, distance, _ = nearest(points, seen, centroids, places)
                yield part.column(0), points, cluster, distance

    return run


def _means(stored: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The centroids moved to the floored mean of their vectors; empty ones stay."""
    assign, (k, dim) = _assign(stored, centroids, axes), centroids.shape

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, dim + 1), dtype=np.int64)  # the last column counts
        for _, points, cluster, _ in assign(batches):
            order = np.argsort(cluster, kind="stable")
            found, first = np.unique(cluster[order], return_index=True)
            sums[found, :dim] += np.add.reduceat(points[order], first)
            sums[found, dim] += np.diff([*first, len(order)])
        cells = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells[0]), pa.array(cells[1]), pa.array(sums[cells])], names=["cluster", "place", "total"])

    sums = np.zeros((k, dim + 1), dtype=np.int64)
    rows = (stored.mapInArrow(total, "cluster long, place long, total long").groupBy("cluster", "place").agg(F.sum("total")))
    for cluster, place, value in rows.collect():  # k * (dim + 1) at most
        sums[cluster, place] = value
    used, out = sums[:, dim] > 0, centroids.copy()
    out[used] = sums[used, :dim] // sums[used, dim:]
    return out


def whole_components(column: Column, dim: int, scale: int) -> Column:
    """floor(scale * x) for each component; null unless there are ``dim``
    components, all of them finite and below ``LARGEST`` after scaling."""
    values = F.transform(column.cast("array<double>"), lambda x: F.floor(x * scale))
    fits = F.forall(column.cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * scale < LARGEST))
    return F.when((F.size(column) == dim) & fits, values.cast("array<int>"))


def centroid_clusters(rows: DataFrame, k: int = 40, rounds: int = 5, dim: int = 64, scale: int = 256, seed: int = 2,
                      id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Vectors with the nearest of ``k`` centroids after ``rounds`` rounds.

    Components count as ``floor(scale * x)``. Centroids start as the vectors
    whose SHA-256 of ``seed:id`` comes first. Returns id, cluster, distance
    (squared), cluster_inertia and inertia (distances summed over the cluster
    and over all vectors) and centroid_sha256 (of the centroid's components,
    joined by commas).

    Vectors that are null or of another length, or that hold a component that
    is null, not finite or ``LARGEST`` in size after scaling, have no row.
    Rows that repeat are vectors of their own, also among the first centroids;
    a null id comes last there. Fewer vectors than ``k`` give fewer centroids,
    and none an empty table. Other columns are not read.
    """
    spark = rows.sparkSession
    kind = dict(rows.dtypes)[id_col]
    schema = f"id {kind}, cluster int, distance long"
    kept = rows.select(F.col(id_col).alias("id"), whole_components(F.col(vector_col), dim, scale).alias("v")).where("v IS NOT NULL")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.select("v", order.alias("h")).orderBy(F.asc_nulls_last("h"), "v").limit(k).collect()
    centroids = np.array([r["v"] for r in first], dtype=np.int64).reshape(-1, dim)
    axes = np.eye(dim)
    if len(first) > 1:
        model = PCA(k=dim, inputCol="x", outputCol="y").fit(kept.select(array_to_vector(F.col("v").cast("array<double>")).alias("x")))
        axes = leading_axes(model.pc.toArray(), model.explainedVariance.toArray())

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = rotate(_matrix(batch.column(1), dim), axes)
            lead = pa.ListArray.from_arrays(np.arange(0, seen.lead.size + 1, axes.shape[1], dtype=np.int32), seen.lead.ravel().astype(np.float32))
            yield pa.RecordBatch.from_arrays([*batch.columns, lead, pa.array(seen.rest)], names=["id", "v", "lead", "rest"])

    path, stored_schema = run_dir(spark, "rotated_vectors"), f"id {kind}, v array<int>, lead array<float>, rest double"
    kept.mapInArrow(prepare, stored_schema).write.parquet(path)
    stored = spark.read.schema(stored_schema).parquet(path)
    for _ in range(rounds if len(first) else 0):
        centroids = _means(stored, centroids, axes)
    assign = _assign(stored, centroids, axes)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in assign(batches):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["id", "cluster", "distance"])

    found = stored.mapInArrow(label, schema).checkpoint()
    cost = {r["cluster"]: r["cost"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("cost")).collect()}  # k rows at most
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = spark.createDataFrame([(c, v, sum(cost.values()), digest[c]) for c, v in cost.items()],
                                     "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
