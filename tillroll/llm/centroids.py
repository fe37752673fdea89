"""Clusters of vectors around centroids, in exact integer arithmetic.

The nearest centroid is found by an equal-average equal-variance search.
Centroids are sorted by the sum of their components.  From a vector's own sum
the search goes outwards, always to the nearer side.  For vectors of ``d``
components with sums ``s`` and spreads ``v`` (root of the summed squares about
the mean), the squared distance is at least ``(s1 - s2)**2 / d + (v1 - v2)**2``.
Once the first term exceeds the best distance found, all centroids further out
do so too and the search ends; where only the whole bound exceeds it, that one
centroid is skipped.  The others are measured in whole numbers.

Components become ``floor(scale * component)``.  Vectors that are null, have
another number of components, or hold null, not finite or too large ones (see
:func:`tillroll.llm.vectors.largest`) are left out.  Equally near centroids:
the smaller number wins.  Repeated rows count each.  With fewer vectors than
wanted centroids there is one for each vector; an empty table gives an empty
result.  Other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import stored
from tillroll.llm.vectors import integer_rows

#: Share added to a bound before it may reject, far above its rounding error.
SLACK = 1e-9


class CentroidSearch:
    """Finds the nearest of some centroids (rows of whole numbers)."""

    def __init__(self, centroids: np.ndarray) -> None:
        sums = centroids.sum(1)
        self.numbers = np.argsort(sums, kind="stable")
        self.rows, self.sums = centroids[self.numbers], sums[self.numbers]
        self.spreads = self._spread(self.rows, self.sums)

    @staticmethod
    def _spread(rows: np.ndarray, sums: np.ndarray) -> np.ndarray:
        dims = rows.shape[1]
        return np.sqrt(((rows - (sums / dims)[:, None]) ** 2).sum(1))

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each row, and the squared distance."""
        count, dims = len(self.rows), rows.shape[1]
        sums = rows.sum(1)
        spreads = self._spread(rows, sums)
        best = np.full(len(rows), np.iinfo(np.int64).max)
        number = np.full(len(rows), count)
        above = np.searchsorted(self.sums, sums)
        below = above - 1
        open_rows = np.arange(len(rows))
        while len(open_rows):
            low, high = below[open_rows], above[open_rows]
            own = sums[open_rows]
            down = np.where(low >= 0, own - self.sums[np.maximum(low, 0)], np.inf)
            up = np.where(high < count, self.sums[np.minimum(high, count - 1)] - own, np.inf)
            by_mean = np.minimum(down, up) ** 2 / dims
            going = np.isfinite(by_mean) & (by_mean <= best[open_rows] * (1 + SLACK))
            open_rows, by_mean = open_rows[going], by_mean[going]
            go_down = (down <= up)[going]
            place = np.where(go_down, low[going], high[going])
            below[open_rows] -= go_down
            above[open_rows] += ~go_down
            bound = by_mean + (spreads[open_rows] - self.spreads[place]) ** 2
            near = bound <= best[open_rows] * (1 + SLACK) + SLACK
            row, place = open_rows[near], place[near]
            gap = rows[row] - self.rows[place]
            distance = np.einsum("ij,ij->i", gap, gap)
            candidate = self.numbers[place]
            better = (distance < best[row]) | ((distance == best[row]) & (candidate < number[row]))
            best[row[better]], number[row[better]] = distance[better], candidate[better]
        return number, best


def hash_order(seed: int, key: str) -> F.Column:
    """A random but repeatable order of rows: SHA-256 of seed and key, in hexadecimal."""
    return F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)


def first_centroids(vectors: DataFrame, key: str, vector: str, count: int, seed: int, dims: int, scale: int) -> np.ndarray:
    """The vectors that come first in :func:`hash_order`, as centroids."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, rows = integer_rows(batch, vector, dims, scale)
            order = batch.column("_order").take(pa.array(places))
            yield pa.RecordBatch.from_arrays([order, pa.array(list(rows), pa.list_(pa.int64()))], ["_order", "row"])

    ordered = vectors.select(hash_order(seed, key).alias("_order"), vector)
    found = ordered.mapInArrow(whole, "_order string, row array<long>").orderBy("_order", "row").limit(count)
    return np.array([r["row"] for r in found.collect()], np.int64).reshape(-1, dims)


def move(vectors: DataFrame, vector: str, centroids: np.ndarray, scale: int) -> np.ndarray:
    """``centroids`` after one round: each the rounded-down mean of the vectors nearest to it.

    Tasks add up their own vectors, so one row for each task, centroid and
    component is shuffled, and as many rows as there are numbers in the
    centroids come to the driver.  A centroid without vectors stays.
    """
    dims = centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = CentroidSearch(centroids)
        sums, sizes = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            _, rows = integer_rows(batch, vector, dims, scale)
            number, _ = search.nearest(rows)
            order = np.argsort(number, kind="stable")
            present, starts = np.unique(number[order], return_index=True)
            if len(present):
                sums[present] += np.add.reduceat(rows[order], starts)
            sizes += np.bincount(number, minlength=len(centroids))
        used = np.flatnonzero(sizes)
        columns = [pa.array(used), pa.array(sizes[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "size", "sums"])

    parts = vectors.select(vector).mapInArrow(add_up, "cluster long, size long, sums array<long>")
    totals = (
        parts.select("cluster", "size", F.posexplode("sums").alias("place", "part"))
        .groupBy("cluster", "place")
        .agg(F.sum("size").alias("size"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
    )
    moved = centroids.copy()
    for row in totals.collect():
        moved[row["cluster"], row["place"]] = int(row["total"]) // row["size"]
    return moved


def assign(vectors: DataFrame, key: str, vector: str, centroids: np.ndarray, scale: int) -> DataFrame:
    """``key``, number of the nearest centroid as ``cluster`` and squared ``distance`` of every usable vector."""
    dims = centroids.shape[1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = CentroidSearch(centroids)
        for batch in batches:
            places, rows = integer_rows(batch, vector, dims, scale)
            number, distance = search.nearest(rows)
            columns = [batch.column(key).take(pa.array(places)), pa.array(number, pa.int32()), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, [key, "cluster", "distance"])

    schema = f"`{key}` {dict(vectors.dtypes)[key]}, cluster int, distance long"
    return vectors.select(key, vector).mapInArrow(place, schema)


def cluster(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    *,
    count: int = 16,
    rounds: int = 3,
    dims: int = 64,
    scale: int = 64,
    seed: int = 1,
) -> DataFrame:
    """Cluster of every vector after some rounds of moving ``count`` centroids.

    Adds to the columns of :func:`assign` ``cluster_inertia`` and ``inertia``,
    the distances summed over the cluster and over all vectors (null beyond a
    long), and ``centroid``, the components of the cluster's centroid.
    """
    centroids = first_centroids(vectors, key, vector, count, seed, dims, scale)
    for _ in range(rounds if len(centroids) else 0):
        centroids = move(vectors, vector, centroids, scale)
    assigned = stored(assign(vectors, key, vector, centroids, scale), "clusters")
    summed = F.sum(F.col("distance").cast("decimal(38,0)"))
    # One row for each centroid from here on.
    sums = assigned.groupBy("cluster").agg(summed.alias("sum"))
    total = F.sum("sum").over(Window.partitionBy())
    sums = sums.select("cluster", F.col("sum").try_cast("long").alias("cluster_inertia"), total.try_cast("long").alias("inertia"))
    shapes = vectors.sparkSession.createDataFrame(
        list(enumerate(centroids.tolist())), "cluster int, centroid array<long>"
    )
    model = sums.join(F.broadcast(shapes), "cluster")
    return assigned.join(F.broadcast(model), "cluster")
