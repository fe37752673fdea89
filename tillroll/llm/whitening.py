"""Whitening of embeddings, with one computation for each distinct vector.

Equal vectors are grouped first, and their number of rows is the weight of the
group in the fit (or one, so that repeats count once).  Tasks centre the distinct
vectors and multiply them with themselves as weighted matrices; the products
added up give the covariance.  Its eigenvectors turn each distinct vector into
uncorrelated components of variance one, which are joined back to all rows.

Components become ``floor(scale * component)`` before; a constant added to all
of them would change no result.  Means and deviations are exact, so only the
covariance and what follows from it are rounded.  Vectors that are null, have
another than the usual number of components, or hold null, not finite or too
large ones (see :func:`tillroll.llm.vectors.largest`) are left out.  Components
along which the vectors do not vary are null.  Repeated rows each get their
result; an empty table gives an empty result.  Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import join_groups, stored
from tillroll.llm.vectors import integer_rows, usual_length


RESULT = "n long, deviation long, whitened array<double>, explained array<double>, identity_error double"


class Mean(NamedTuple):
    """Number of vectors and their sum, as whole numbers for each component."""

    count: int
    sums: list[int]

    def split(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean as a whole part and the remainder of the division by ``count``."""
        whole = [s // self.count for s in self.sums]
        return np.array(whole), np.array([s - w * self.count for s, w in zip(self.sums, whole, strict=True)])


def _matrix(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    data = b"".join(batch.column("vector").to_pylist())
    return np.frombuffer(data, "<i4").reshape(-1, dims).astype(np.int64)


def _centred(rows: np.ndarray, mean: Mean) -> np.ndarray:
    whole, rest = mean.split()
    return (rows - whole) - rest / mean.count


def _keyed(vectors: DataFrame, key: str, vector: str, dims: int, scale: int) -> DataFrame:
    """``key`` and the usable vectors as 32-bit integers in one binary value."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, rows = integer_rows(batch, vector, dims, scale)
            packed = pa.array([row.tobytes() for row in rows.astype("<i4")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(key).take(pa.array(places)), packed], [key, "vector"])

    schema = f"`{key}` {dict(vectors.dtypes)[key]}, vector binary"
    return vectors.select(key, vector).mapInArrow(pack, schema)


def weighted_mean(groups: DataFrame, dims: int) -> Mean:
    """Exact sums of the vectors of ``groups``, each taken ``weight`` times."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = 0, np.zeros(dims, np.int64)
        for batch in batches:
            weights = batch.column("weight").to_numpy()
            count += int(weights.sum())
            sums += weights @ _matrix(batch, dims)
        yield pa.RecordBatch.from_arrays([pa.array([count]), pa.array([sums], pa.list_(pa.int64()))], ["count", "sums"])

    parts = groups.select("vector", "weight").mapInArrow(add_up, "count long, sums array<long>")
    exact = [F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(str(i)) for i in range(dims)]
    count, *sums = parts.agg(F.sum("count"), *exact).first()
    return Mean(count or 0, [int(s or 0) for s in sums])


def weighted_covariance(groups: DataFrame, column: str, mean: Mean | None, size: int) -> np.ndarray:
    """Sum of weighted outer products of the centred vectors in ``column``.

    With ``mean`` the column holds packed integer vectors to centre, else
    arrays of doubles that are centred already.  Each task sends one matrix,
    and one matrix comes to the driver.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if mean:
                rows = _centred(_matrix(batch, size), mean)
            else:
                rows = batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            total += (rows * batch.column("weight").to_numpy()[:, None]).T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(size)), pa.array(list(total), pa.list_(pa.float64()))], ["i", "row"])

    parts = groups.select(column, "weight").mapInArrow(multiply, "i long, row array<double>")
    cells = parts.select("i", F.posexplode("row").alias("j", "part")).groupBy("i", "j").agg(F.sum("part").alias("sum"))
    matrix = np.zeros((size, size))
    for cell in cells.collect():
        matrix[cell["i"], cell["j"]] = cell["sum"]
    return matrix


def principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and their unit eigenvectors as columns; no variance is exactly 0."""
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    noise = values[0] * len(values) * np.finfo(float).eps
    return np.where(values > noise, values, 0.0), axes


def _project(groups: DataFrame, mean: Mean, axes: np.ndarray) -> DataFrame:
    """``groups`` with the ``deviation`` of each vector and its ``whitened`` components along ``axes``."""
    dims = len(axes)
    whole, rest = mean.split()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch, dims)
            centred = _centred(rows, mean)
            # Whole numbers may wrap round on the way; a sum that fits a long is exact all the same.
            gaps = (rows - whole) * np.int64(mean.count) - rest
            fits = ((centred * mean.count) ** 2).sum(1) < 2**63 * (1 - 1e-9)
            columns = [
                batch.column("digest"),
                batch.column("copies"),
                batch.column("weight"),
                pa.array((gaps * gaps).sum(1), mask=~fits),
                pa.array(list(centred @ axes), pa.list_(pa.float64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["digest", "copies", "weight", "deviation", "whitened"])

    return groups.mapInArrow(project, "digest binary, copies long, weight long, deviation long, whitened array<double>")


def whiten(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    *,
    components: int = 32,
    scale: int = 64,
    repeats_count: bool = True,
) -> DataFrame:
    """``key`` and the ``whitened`` components of every usable vector, the strongest first.

    Adds ``n`` (vectors in the fit), ``deviation`` (squares of ``n`` times the
    vector less the sum of all vectors, added up; null beyond a long),
    ``explained`` (share of the variance on each component) and
    ``identity_error`` (how far the covariance of the whitened vectors is from
    the identity, at most).  ``repeats_count=False`` fits on distinct vectors.
    """
    dims = usual_length(vectors, vector)
    keyed = _keyed(vectors, key, vector, dims, scale)
    weight = F.col("copies") if repeats_count else F.lit(1).cast("long")
    groups = keyed.groupBy("vector").agg(F.count("*").alias("copies"))
    digest = F.unhex(F.sha2("vector", 256)).alias("digest")
    groups = stored(groups.select(digest, "vector", "copies", weight.alias("weight")), "vector-groups")
    mean = weighted_mean(groups, dims)
    if not mean.count:
        key_type = dict(vectors.dtypes)[key]
        return vectors.sparkSession.createDataFrame([], f"`{key}` {key_type}, {RESULT}")
    values, axes = principal_axes(weighted_covariance(groups, "vector", mean, dims) / mean.count)
    size = min(components, dims)
    varying = min(size, int(np.count_nonzero(values)))
    whitened = stored(_project(groups, mean, axes[:, :varying] / np.sqrt(values[:varying])), "whitened")
    error = 0.0
    if varying:
        identity = weighted_covariance(whitened, "whitened", None, varying) / mean.count
        error = float(np.abs(identity - np.eye(varying)).max())
    shares = [F.lit(float(v / values.sum()) if varying else None).cast("double") for v in values[:size]]
    joined = join_groups(keyed.select(key, digest), whitened, "digest", "copies", [key])
    return joined.select(
        key,
        F.lit(mean.count).cast("long").alias("n"),
        "deviation",
        F.concat("whitened", F.array_repeat(F.lit(None).cast("double"), size - varying)).alias("whitened"),
        F.array(*shares).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
