"""NumPy helpers for ragged arrays: many short lists stored as a flat values array plus offsets."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowwarden.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def odd_multipliers(count: int) -> np.ndarray:
    """Generate deterministic pseudo-random odd integers. Multiplying by any of them permutes the 32-bit integers."""
    return (
        mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA).astype(np.uint32)
        | 1
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list, returning 0 for empty lists. For boolean input, count the true values."""
    is_nonempty = np.diff(offsets) > 0
    totals = np.zeros(
        len(is_nonempty), np.int64 if values.dtype == bool else values.dtype
    )
    totals[is_nonempty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][is_nonempty], dtype=totals.dtype
    )
    return totals


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row where any key differs from the previous row."""
    mask = np.ones(len(keys[0]), bool)
    mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return mask


def run_lengths(keys: np.ndarray) -> np.ndarray:
    """Return the length of each run of equal keys."""
    return np.diff(np.flatnonzero(is_run_start(keys)), append=len(keys))


def positions_in_run(*keys: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its run of equal keys."""
    row_indices = np.arange(len(keys[0]))
    return row_indices - np.maximum.accumulate(
        np.where(is_run_start(*keys), row_indices, 0)
    )


def sort_unique_lists(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each list, returning the new values and offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = is_run_start(values)
    is_first[offsets[offsets < len(values)]] = True
    return values[is_first], lengths_to_offsets(is_first)[offsets]


def from_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of an Arrow list array. Null lists are treated as empty."""
    return pc.list_flatten(list_array).to_numpy(False), pc.list_value_length(
        list_array
    ).fill_null(0).to_numpy(False)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def list_array_to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix."""
    return pc.list_flatten(list_array).to_numpy(False).reshape(len(list_array), -1)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_bytes(rows: np.ndarray, counts: np.ndarray | None = None) -> pa.BinaryArray:
    """Pack rows into an Arrow binary array, which Spark transfers faster than a list array.

    Each value holds one row, or the number of rows given by ``counts``.
    """
    row_offsets = (
        np.arange(len(rows) + 1) if counts is None else lengths_to_offsets(counts)
    )
    byte_offsets = pa.array(row_offsets * rows[:1].nbytes, pa.int32()).buffers()[1]
    data = pa.py_buffer(rows.ravel().view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(row_offsets) - 1, [None, byte_offsets, data]
    )


def from_bytes(values: pa.Array, dtype: np.dtype | type) -> np.ndarray:
    """Unpack a non-empty Arrow binary array into a flat NumPy array with a numeric or structured ``dtype``."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [values.offset, values.offset + len(values)]
    ].tolist()
    return np.frombuffer(data[start:end], dtype)


def to_struct_array(**columns: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named columns."""
    return pa.record_batch(columns).to_struct_array()
