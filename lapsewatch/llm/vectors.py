"""Helpers for columns that hold vectors as arrays of numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_finite(vector: str | Column) -> Column:
    """Whether a vector is there and none of its entries is NULL, NaN or infinite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite, F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray, dtype=np.float64) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.astype(dtype, copy=False).reshape(len(column), -1)


def most_common_size(rows: DataFrame, vector: str) -> int:
    """The length that most vectors have, the greater of equally common ones; 0 without vectors."""
    sizes = rows.groupBy(F.size(vector).alias("size")).agg(F.count(F.lit(1)).alias("rows"))
    found = sizes.agg(F.max_by("size", F.struct("rows", "size"))).first()[0]
    return found or 0
