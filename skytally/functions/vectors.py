"""Expressions over `array<float>` vectors, and conversion helpers for tasks that process Arrow batches."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

DISTANCE_DECIMALS = 6


def is_nonzero_vector(vector: Column | str) -> Column:
    """Return false for a zero vector, whose cosine similarity is undefined, and null for a null vector."""
    return (F.array_max(vector) != 0) | (F.array_min(vector) != 0)


def fingerprint(vector: Column | str) -> Column:
    """Return a 128-bit hash of the vector, as a grouping or join key that avoids comparing hundreds of floats."""
    return F.concat_ws(
        "-", F.hex(F.xxhash64(vector)), F.hex(F.xxhash64(F.lit(1), vector))
    )


def require_dimension(vector: Column, dimension: int) -> Column:
    """Return the vector unchanged, failing the job on a dimension mismatch. Nulls pass through."""
    message = F.concat(
        F.lit(f"expected a vector of {dimension} values, got "),
        F.array_size(vector).cast("string"),
    )
    return F.when(F.array_size(vector) != dimension, F.raise_error(message)).otherwise(
        vector
    )


def cosine_distance_to(vector: Column | str, target: Sequence[float]) -> Column:
    """Return the rounded cosine distance from each non-null vector to `target`, or null if either is a zero vector."""
    unit_target = normalize_rows(np.array([target], dtype=np.float64))[0]

    @F.arrow_udf("double")
    def cosine_distance(vectors: pa.Array) -> pa.Array:
        return pa.array(
            rounded_distance(to_normalized_matrix(vectors) @ unit_target),
            from_pandas=True,
        )

    return cosine_distance(vector)


def rounded_distance(similarity: np.ndarray) -> np.ndarray:
    return np.round(np.clip(1.0 - similarity, 0.0, 2.0), DISTANCE_DECIMALS)


def angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1.0, 1.0))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. All-zero rows become NaN."""
    with np.errstate(invalid="ignore"):
        return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to a float64 matrix."""
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().astype(np.float64).reshape(len(combined), -1)


def to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return normalize_rows(to_matrix(vectors))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    n_rows, dimension = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * dimension, matrix.ravel()
    )
