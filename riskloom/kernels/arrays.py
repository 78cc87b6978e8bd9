"""Conversions between Arrow columns of equal-length arrays and NumPy matrices."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow list column to a matrix with one row per list."""
    arrays = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def coalesce_to_matrices(
    batches: Iterable[pa.Array], min_elements: int
) -> Iterator[np.ndarray]:
    """Stack consecutive batches into matrices of at least ``min_elements`` values; the last may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(to_matrix(batch))
        if sum(matrix.size for matrix in buffer) >= min_elements:
            stacked, buffer = np.vstack(buffer), []
            yield stacked
    if buffer:
        yield np.vstack(buffer)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list column with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def iter_feature_columns(
    vectors: pa.StructArray, features: Iterable[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and values of each feature's stored entries in dense or sparse MLlib vector structs."""
    if vectors.field("type").to_numpy().all():
        row_indices, matrix = np.arange(len(vectors)), to_matrix(
            vectors.field("values")
        )
        yield from ((row_indices, matrix[:, feature]) for feature in features)
        return
    lengths = vectors.field("values").value_lengths().to_numpy()
    row_indices = np.repeat(np.arange(len(vectors), dtype=np.int32), lengths)
    col_indices = (
        np.arange(len(row_indices)) - (lengths.cumsum() - lengths)[row_indices]
    )
    col_indices[(vectors.field("type").to_numpy() == 0)[row_indices]] = (
        vectors.field("indices").flatten().to_numpy()
    )
    order = np.argsort(
        col_indices.astype(np.min_scalar_type(col_indices.max(initial=0))),
        kind="stable",
    )
    col_indices = col_indices[order]
    values = vectors.field("values").flatten().to_numpy()
    for feature in features:
        entries = order[slice(*np.searchsorted(col_indices, [feature, feature + 1]))]
        yield row_indices[entries], values[entries]
