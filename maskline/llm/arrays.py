"""Ragged array helpers for executor tasks: a flat NumPy array, with `offsets` for each row start and the final end."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# The 64-bit golden ratio, and the multipliers of the SplitMix64 finalizer.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def offsets_of(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_row(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each element within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + size)` for each start and size."""
    offsets = offsets_of(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the 64-bit sum of each row, or 0 for an empty row."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def filter_offsets(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the row offsets after keeping only the elements where `mask` is true."""
    return offsets - np.searchsorted(np.flatnonzero(~mask), offsets)


def run_start_mask(values: np.ndarray, offsets: np.ndarray | None = None) -> np.ndarray:
    """Return a mask of the elements that differ from the previous element or start a row."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    if offsets is not None:
        is_start[offsets[offsets < len(values)]] = True
    return is_start


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default
) -> np.ndarray:
    """Return the value for each of `query_keys`, or `default` if it is not found. `keys` must be sorted."""
    if not len(keys):
        return np.full(query_keys.shape, default, values.dtype)
    indices = np.searchsorted(keys, query_keys).clip(max=len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + np.uint64(
        (seed + 1) * int(_GOLDEN_GAMMA) % 2**64
    )
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each full sliding window of `width` hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for step in range(1, width):
        combined *= _GOLDEN_GAMMA
        combined += hashes[step : step + num_windows]
    return combined


def make_span_hasher(
    hashes: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that hashes `[start, end)` spans of `hashes` in constant time per span."""
    powers, inverse_powers = (
        np.full(len(hashes), pow(int(_GOLDEN_GAMMA), sign, 2**64), np.uint64).cumprod()
        for sign in (1, -1)
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(hashes * powers))
    return (
        lambda starts, ends: (prefix_sums[ends] - prefix_sums[starts])
        * inverse_powers[starts]
    )


def get_byte_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array without copying the bytes."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of each row."""
    buffers = [
        None,
        pa.array(offsets * values.itemsize, pa.int32()).buffers()[1],
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    return to_binary_array(data, offsets).view(pa.string())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
