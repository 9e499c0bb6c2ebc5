"""Utilities for ragged NumPy arrays, stored as flat ``values`` and row offsets (``bounds``)."""

import numpy as np
import pyarrow as pa

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map 64-bit hashes to ``2 ** bits`` buckets using their high bits."""
    return (hashes >> (64 - bits)).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each row independently of the others. For booleans, count the true values."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    nonempty_rows = np.flatnonzero(np.diff(bounds))
    sums = np.zeros(len(bounds) - 1, dtype)
    sums[nonempty_rows] = np.add.reduceat(values, bounds[nonempty_rows], dtype=dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def occurrence_numbers(values: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each value."""
    order = np.argsort(values, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(values[order]))
    prior_counts = np.empty(len(values), np.int64)
    prior_counts[order] = concat_ranges(0, np.diff(run_starts, append=len(values)))
    return prior_counts


def gather_sums(
    table: np.ndarray, indices: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Sum the ``table`` rows selected by each ragged row of ``indices`` (a sparse matrix product).

    Short rows are vectorized, one position at a time; the few long rows are summed individually.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    lengths = np.append(lengths[order], 0)
    starts = bounds[order]
    num_long_rows = int(np.argmin(lengths + np.arange(len(lengths))))
    sums = np.zeros((len(order), table.shape[1]), table.dtype)
    for row in range(num_long_rows):
        sums[row] = table.take(
            indices[starts[row] : starts[row] + lengths[row]], 0
        ).sum(0)
    for position, end in enumerate(
        np.searchsorted(-lengths, -np.arange(lengths[num_long_rows]))
    ):
        sums[num_long_rows:end] += table.take(
            indices[starts[num_long_rows:end] + position], 0
        )
    return sums.take(np.argsort(order), 0)


def as_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def as_packed(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Pack each row of a ragged array into a binary value of little-endian uint32s."""
    offsets = pa.py_buffer((4 * bounds).astype(np.int32))
    data = pa.py_buffer(values.astype("<u4"))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def flatten_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return an Arrow list array's flat values and row offsets. Null lists become empty rows."""
    lengths = list_array.value_lengths().fill_null(0).to_numpy()
    return list_array.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )
