"""Utilities for embeddings stored as numeric arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_max,
    coalesce,
    floor,
    lit,
    transform,
)


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and has no null, NaN or infinite elements."""
    values = vector.cast("array<double>")
    # Spark orders NaN above infinity, and array_contains returns null if there is no match and the array has a null.
    below_infinity = coalesce(array_max(values) < float("inf"), lit(True))
    return array_contains(values, float("-inf")).eqNullSafe(False) & below_infinity


def quantise(vector: Column, scale: float) -> Column:
    """Multiply each element by `scale` and round down to an integer."""
    return transform(vector, lambda x: floor(x.cast("double") * scale))


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, right-padding vectors shorter than `width` with zeros."""
    values = pc.list_flatten(vectors).to_numpy()
    if len(values) == len(vectors) * width:
        return values.reshape(len(vectors), width)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        values
    )
    return matrix


def matrix_to_vectors(matrix: np.ndarray) -> pa.ListArray:
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )
