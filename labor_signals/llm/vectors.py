"""Helpers for validating embedding columns and converting them to NumPy matrices in a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_nonzero(vector: Column | str) -> Column:
    """Check that a vector is non-null, nonzero and finite, so cosine similarity is defined."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.coalesce(is_finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize finite, nonzero vectors of equal dimension into the rows of a float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scaling by a power of two is exact and avoids overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.sqrt(np.square(matrix).sum(axis=1, keepdims=True))


def group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each distinct dimension, yield a row mask and the matching vectors, L2-normalized."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        yield dims == dim, normalize_vectors(vectors.filter(dims == dim))
