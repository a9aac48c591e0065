"""Vectors as whole numbers, so that distances and inner products are exact and come out alike on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Steps per unit: a component x becomes floor(STEPS * x).
STEPS = 256
#: Components up to this size keep sums of squares and products exact in double precision.
LARGEST = 1 << 21


def usable_vectors(frame: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector is not null and has only finite components."""
    def broken(x):
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    return frame.where(F.col(vector).isNotNull() & ~F.exists(vector, broken))


def whole_numbers(column: pa.ListArray) -> np.ndarray:
    """A column of usable vectors as a matrix of whole numbers, one row each; all must have the same length."""
    points = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * STEPS)
    if points.size and np.abs(points).max() > LARGEST:
        raise ValueError(f"a vector has a component beyond {LARGEST // STEPS}")
    sizes = np.diff(column.offsets.to_numpy())
    if len(sizes) and (sizes != sizes[0]).any():
        raise ValueError("vectors differ in length")
    return points.reshape(len(column), -1 if points.size else 0)


def packed(rows: np.ndarray) -> pa.Array:
    """The rows of an array as binary values."""
    data = np.ascontiguousarray(rows).reshape(len(rows), -1)
    width = data.shape[1] * data.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int64) * width
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(
        data.tobytes())]).cast(pa.binary())


def unpacked(column: pa.Array, dtype: str, *shape: int) -> np.ndarray:
    """Binary values as an array with one row of the given shape each."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), *shape)
