"""Helpers for validating embedding columns and converting them to NumPy matrices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector: Column | str) -> Column:
    """Return false if a vector is null, empty or all zeros, or has a null or non-finite element."""
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return F.coalesce(
        is_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more vectors of equal dimension to a float64 matrix, one vector per row."""
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)


def split_by_dimension(
    batch: pa.RecordBatch | pa.Table,
) -> Iterator[pa.RecordBatch | pa.Table]:
    """Split rows by the dimension of their `vector`."""
    dimensions = pc.list_value_length(batch["vector"])
    return (
        batch.filter(pc.equal(dimensions, dimension))
        for dimension in pc.unique(dimensions)
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, rescaling first to avoid overflow and underflow."""
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
