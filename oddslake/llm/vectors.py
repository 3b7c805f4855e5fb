"""Shared helpers for embedding operators: vector validation and conversion of Arrow lists to matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_contains, array_max, coalesce, col, lit


def as_doubles(column_name: str = "embedding") -> Column:
    """Cast a numeric array column to `array<double>`."""
    return col(column_name).cast("array<double>")


def is_finite_vector(column_name: str = "embedding") -> Column:
    """Check that a vector is non-null and all its entries are finite numbers. The result is never null."""
    # These functions support codegen, unlike a lambda. `array_contains` returns null if it finds no match and an entry
    # is null, and NaN sorts above infinity.
    entries = as_doubles(column_name)
    infinity = float("inf")
    is_bounded = coalesce(array_max(entries), lit(0)) < infinity
    return (~array_contains(entries, -infinity) & is_bounded).eqNullSafe(True)


def filter_finite_vectors(vectors: pa.Array) -> pa.Array:
    """Keep the vectors that pass `is_finite_vector`. Filtering in the task avoids evaluating an expensive column twice."""
    vectors = vectors.drop_null()
    invalid_entries = np.flatnonzero(
        ~np.isfinite(vectors.flatten().to_numpy(zero_copy_only=False))
    )
    if not len(invalid_entries):
        return vectors
    invalid_rows = np.searchsorted(
        np.cumsum(vectors.value_lengths().to_numpy()), invalid_entries, side="right"
    )
    return vectors.take(np.delete(np.arange(len(vectors)), invalid_rows))


def to_padded_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to `width` (by default, the longest vector's length)."""
    lengths = vectors.value_lengths().to_numpy()
    entries = vectors.flatten().to_numpy()
    width = lengths.max(initial=0) if width is None else width
    if lengths.max(initial=0) > width:
        raise ValueError(
            f"A vector has {lengths.max()} dimensions where at most {width} are expected."
        )
    matrix = np.zeros((len(vectors), width), entries.dtype)
    matrix[np.arange(width) < lengths[:, None]] = entries
    return matrix
