"""Embedding vectors as exact integers, and their way through Arrow and numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

# Scaled components are smaller than this, so squared distances fit a long.
LARGEST = 1 << 27


def scaled(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; NULL unless all components are finite numbers.

    Vectors with a scaled component of ``LARGEST`` or more count as not finite.
    """
    found = F.transform(vector, lambda x: F.coalesce(x.cast("double"), F.lit(float("nan"))) * scale)
    # NaN is greater than any number, so it fails the comparison.
    usable = (F.size(vector) > 0) & F.forall(found, lambda x: F.abs(x) < LARGEST)
    return F.when(usable, F.transform(found, lambda x: F.floor(x).cast("int")))


def schema_with(df: DataFrame, name: str, kind: DataType) -> StructType:
    """The schema of ``df`` and one more column."""
    return StructType([*df.schema, StructField(name, kind)])


def matrix(column: pa.Array | pa.ChunkedArray, dtype=np.int64) -> np.ndarray:
    """Lists of equal length as the rows of one matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(dtype, copy=False)


def values(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column without nulls."""
    return column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column.to_numpy()


def lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The rows of a matrix as lists."""
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel(), kind))


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Between all rows of ``a`` and ``b``, in floating point; exact for integers while they stay below 2**53."""
    a, b = a.astype(float), b.astype(float)
    found = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    return np.maximum(found, 0)
