"""NumPy helpers for ragged arrays: many short lists stored as flat values plus offsets."""

from itertools import pairwise

import numpy as np
import pyarrow as pa


def offsets_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = offsets_from_lengths(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort`` of unsigned integers, optimized for hash values.

    Sorting keys that pack each hash's high bits with its index leaves only a few elements out of
    order, which makes the final stable sort cheap.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    keys = hashes.astype(np.uint64) << np.uint64(64 - 8 * hashes.itemsize) & ~index_mask
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    order = (keys & index_mask).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def filter_lists(
    values: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Filter the elements of each list by ``mask`` and return the new values and offsets."""
    indices = np.flatnonzero(mask)
    return values[indices], np.searchsorted(indices, offsets)


def sort_unique_per_list(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each list in ascending order and deduplicate it. ``values`` is reordered in place."""
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = run_start_mask(values)
    is_first[offsets[offsets < len(values)]] = True
    return filter_lists(values, offsets, is_first)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of each list."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a string or binary column, reading its bytes as ``dtype``."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_byte_planes(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split each list into byte planes (all first bytes, then second, ...) so small ints compress."""
    matrix = values.view(np.uint8).reshape(len(values), values.itemsize)
    return pa.array(
        [matrix[a:b].T.tobytes() for a, b in pairwise(offsets.tolist())], pa.binary()
    )


def from_byte_planes(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of one or more lists packed by :func:`to_byte_planes`."""
    itemsize = np.dtype(dtype).itemsize
    lists = [
        np.frombuffer(planes, np.uint8).reshape(itemsize, -1)
        for planes in column.to_pylist()
    ]
    values = np.stack(list(np.hstack(lists)), axis=1).view(dtype).ravel()
    return values, offsets_from_lengths([planes.shape[1] for planes in lists])


def eight_byte_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each position as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))
