"""Embedding vectors as integer matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every integer up to this size is a double, so sums of products below it are exact in floating point.
EXACT = 2**53


def is_usable(vector: Column, width: int, scale: int) -> Column:
    """Whether a vector has ``width`` entries, none of them null, NaN, infinite or, times ``scale``, too large for a long."""
    return (F.size(vector) == width) & F.forall(vector, lambda entry: F.abs(entry.cast("double") * scale) < 2.0**62)


def usual_width(table: DataFrame, column: str) -> int:
    """The most frequent length of the vectors in ``column``, the larger one of equally frequent; 0 without vectors."""
    size = F.size(column).alias("width")
    row = table.where(F.size(column) > 0).groupBy(size).count().orderBy(F.desc("count"), F.desc("width")).first()
    return row["width"] if row else 0


def scaled(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """``floor(scale * entry)`` of each vector's entries: int64, or Python integers where they need more room."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), width)
    whole = np.floor(entries * scale)
    if np.abs(whole).max(initial=0) < EXACT:
        return whole.astype(np.int64)
    return np.array([[int(entry) for entry in row] for row in whole], dtype=object)


def as_longs(values: np.ndarray) -> pa.Array:
    """Integers as a column of longs; null where a value needs more than 64 bits."""
    if values.dtype != object:
        return pa.array(values.astype(np.int64))
    return pa.array([int(value) if abs(value) < 2**63 else None for value in values], pa.int64())
