"""Conversions between Arrow columns and NumPy arrays inside a Spark task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack arrays into a float64 matrix. Requires at least one array, all of equal length."""
    values = pc.list_flatten(vectors).to_numpy()
    return values.astype(np.float64, copy=False).reshape(len(vectors), -1)


def to_arrays(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of ``matrix`` to an Arrow list array."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def pack_binary(values: np.ndarray, starts: np.ndarray | tuple[int] = (0,)) -> pa.Array:
    """Pack ``values`` into a binary column, with one entry per row offset in ``starts``.

    Binary values are shuffled as one memory copy, whereas Spark converts arrays element by element.
    """
    values = np.ascontiguousarray(values)
    offsets = np.r_[starts, len(values)].astype(np.int64) * values[:1].nbytes
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.ravel())]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )


def unpack_binary(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack all entries of a packed binary column into one flat array."""
    if len(column) == 0:
        return np.empty(0, dtype)
    entries = column.cast(pa.large_binary()).combine_chunks()
    _, offsets, data = entries.buffers()
    start = np.frombuffer(offsets, np.int64)[entries.offset]
    return np.frombuffer(data[start : start + entries.total_values_length], dtype)


def lookup_indices(values: pa.ChunkedArray, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    if pa.types.is_dictionary(values.type):
        values = values.combine_chunks()
        return lookup_indices(values.dictionary, value_set)[values.indices.to_numpy()]
    return pc.index_in(values, value_set).fill_null(-1).to_numpy().astype(np.intp)
