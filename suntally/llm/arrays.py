"""NumPy helpers for executor-side code. A ragged array is stored as a flat array plus row start offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first row and wherever any column differs from the previous row."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute a stable argsort of non-negative integers by packing each key with its index and sorting once."""
    index_bits = len(keys).bit_length()
    return (
        np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys)))
        & (1 << index_bits) - 1
    )


def sorted_unique_pairs(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (key, value) pairs, sorted by key and then by value."""
    order = np.argsort(values)
    order = order[stable_argsort(keys[order])]
    keys, values = keys[order], values[order]
    distinct_mask = run_start_mask(keys, values)
    return keys[distinct_mask], values[distinct_mask]


def range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return ``min(values[start:end])`` for each range. Expects non-empty ranges in roughly ascending order."""
    bounds = np.column_stack([starts, ends]).ravel()
    return np.minimum.reduceat(np.pad(values, (0, 1)), bounds)[::2]


def find_syncmers(hashes: np.ndarray, gap: int) -> np.ndarray:
    """Find the starts of windows of ``gap + 1`` hashes whose minimum is first or last (closed syncmers; Edgar, 2021).

    Identical content yields the same syncmers at any offset, and any ``gap`` consecutive positions have at least one.
    """
    if len(hashes) <= gap:
        return np.empty(0, np.int64)
    minima, window_size = hashes, 1
    while window_size <= gap:
        step = min(window_size, gap + 1 - window_size)
        minima = np.minimum(minima[:-step], minima[step:])
        window_size = window_size + step
    return np.flatnonzero(np.minimum(hashes[:-gap], hashes[gap:]) == minima)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous row slices whose total size, excluding each slice's last row, is below ``limit``."""
    for start, length in zip(*runs(lengths_to_offsets(sizes)[:-1] // limit)):
        yield slice(int(start), int(start + length))


def list_array(values: np.ndarray, row_indices: np.ndarray, n_rows: int) -> pa.Array:
    """Build an Arrow array with one list of longs per row from 64-bit hashes sorted by row index."""
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=n_rows))
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values.view(np.int64)
    )


def flatten_lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into parallel arrays of row indices and values."""
    lists = column.combine_chunks()
    return (
        lengths_to_row_indices(lists.value_lengths().to_numpy()),
        lists.flatten().to_numpy(),
    )
