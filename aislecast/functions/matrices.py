"""Conversions between Arrow list columns and NumPy matrices for batch processing of series."""

import numpy as np
import pyarrow as pa


def to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert equal-length lists to a float64 matrix with one row per list. Nulls become NaN."""
    values = (
        lists.flatten().cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)
    )
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def to_lists(matrix: np.ndarray, nan_as_null: bool = False) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    values = pa.array(matrix.ravel(), from_pandas=nan_as_null)
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, values
    )


def list_parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the index of the parent list for each element of the flattened lists."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0))
