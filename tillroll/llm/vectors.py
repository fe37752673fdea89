"""Embeddings as exact integer vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def largest(dims: int) -> int:
    """Greatest size of a component for which all squared distances fit a long."""
    return int((2**62 / dims) ** 0.5) // 2


def integer_rows(batch: pa.RecordBatch, vector: str, dims: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable rows of a batch, and ``floor(scale * component)`` for each of them.

    Usable vectors have ``dims`` components, none of them null, not finite or
    too large for exact sums of squares (:func:`largest`).
    """
    column = batch.column(vector)
    right = pc.fill_null(pc.equal(pc.list_value_length(column), dims), False)
    values = column.filter(right).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dims)
    scaled = np.floor(values * scale)
    usable = (np.abs(scaled) <= largest(dims)).all(1)
    return np.flatnonzero(right.to_numpy(zero_copy_only=False))[usable], scaled[usable].astype(np.int64)


def usual_length(vectors: DataFrame, vector: str) -> int:
    """The most common number of components, the greater of equally common ones; 1 without vectors."""
    lengths = vectors.where(F.size(vector) > 0).groupBy(F.size(vector).alias("n")).count()
    found = lengths.orderBy(F.desc("count"), F.desc("n")).first()
    return found["n"] if found else 1
