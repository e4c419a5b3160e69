"""Vectorized helpers for use within tasks: convert between Arrow list columns and NumPy matrices."""

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert `vectors` to a matrix with one row each. Requires at least one vector, all of the same dimension."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert `matrix` to an Arrow list array with one vector per row."""
    offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_sparse(vectors: pa.Array) -> pa.Array:
    """Convert dense vectors to sparse structs of `dimension`, nonzero indices (`places`) and `values`."""
    matrix = to_matrix(vectors)
    rows, cols = np.nonzero(matrix)
    offsets = pa.array(np.searchsorted(rows, np.arange(len(matrix) + 1)), pa.int32())
    list_arrays = (
        pa.ListArray.from_arrays(offsets, data)
        for data in (cols.astype(np.int32), matrix[rows, cols])
    )
    return pa.StructArray.from_arrays(
        [vectors.value_lengths(), *list_arrays], ["dimension", "places", "values"]
    )


def from_sparse(vectors: pa.ChunkedArray) -> pa.ListArray:
    """Convert the output of `to_sparse` back to dense vectors."""
    dimension, indices, values = vectors.combine_chunks().flatten()
    matrix = np.zeros((len(vectors), dimension[0].as_py()), np.float32)
    matrix[indices.value_parent_indices().to_numpy(), indices.flatten().to_numpy()] = (
        values.flatten().to_numpy()
    )
    return to_vectors(matrix)


def row_bytes(matrix: np.ndarray) -> pa.FixedSizeBinaryArray:
    """Return each row of `matrix` as a fixed-size binary value."""
    buffer = pa.py_buffer(np.ascontiguousarray(matrix))
    return pa.Array.from_buffers(
        pa.binary(matrix.shape[1] * matrix.itemsize), len(matrix), [None, buffer]
    )


def row_dots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the row-wise dot product of `left` and `right` in double precision."""
    return np.einsum("ij,ij->i", left, right, dtype=np.float64)


def row_cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the row-wise cosine similarity of `left` and `right`; 0 where either row is a zero vector."""
    norm_products = np.sqrt(row_dots(left, left) * row_dots(right, right))
    return np.clip(
        row_dots(left, right) / np.where(norm_products > 0, norm_products, 1), -1, 1
    )


def normalize_rows(matrix: np.ndarray, dtype: DTypeLike = np.float32) -> np.ndarray:
    """L2-normalize each row of `matrix` and cast to `dtype`; zero rows stay zero."""
    norms = np.sqrt(row_dots(matrix, matrix))
    return (matrix / np.where(norms > 0, norms, 1)[:, None]).astype(dtype)
