"""NumPy utilities for ragged arrays: flat values, with ``bounds[i]:bounds[i + 1]`` belonging to group ``i``."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB

# Mask n keeps the first n bytes of a little-endian 64-bit integer.
LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def hash_pair(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Hash ordered pairs of uint64 values."""
    return mix64(first * GOLDEN + second)


def hash_to_range(hashes: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """Map hashes monotonically to integers in ``[0, sizes)``."""
    return (((hashes >> 32) * sizes) >> 32).view(np.int64)


def pack_pairs(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Pack pairs of 32-bit integers into 64-bit integers, which sort much faster."""
    return (high.astype(np.int64, copy=False) << 32) | low


def unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split the output of ``pack_pairs`` into its high and low 32 bits."""
    return pairs >> 32, pairs & 0xFFFFFFFF


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a zero-copy view of the little-endian uint64 at each byte offset."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the bounds of consecutive groups with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def group_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def enumerate_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the group sizes."""
    bounds = sizes_to_bounds(sizes)
    group_ids = group_indices(bounds)
    return group_ids, np.arange(len(group_ids)) - bounds[group_ids]


def sum_groups(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each group, returning 0 for empty groups."""
    is_nonempty = np.diff(bounds) > 0
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), values.dtype)
    sums[is_nonempty] = np.add.reduceat(values, bounds[:-1][is_nonempty])
    return sums


def hash_sequences(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash of each group, returning 0 for empty groups."""
    _, positions = enumerate_groups(np.diff(bounds))
    return sum_groups(hash_pair(values, positions.astype(np.uint64)), bounds)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than ``np.unique`` on 64-bit integers."""
    values = np.sort(values)
    return values[run_bounds(values)[:-1]]


def find_sorted(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up values in a sorted table; return a membership mask and the table indices of the matches."""
    indices = np.searchsorted(table, values)
    found = indices < len(table)
    found[found] = table[indices[found]] == values[found]
    return found, indices[found]


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each group."""
    buffers = [
        None,
        pa.py_buffer(bounds * values[:1].nbytes),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def lists(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, row_count: int
) -> pa.ListArray:
    """Build an Arrow list array from values that are already sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(row_count + 1)), values
    )
