"""NumPy and Arrow array helpers shared by the tasks of several operators."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# An odd multiplier for polynomial hashes modulo 2**64: the golden ratio in fixed point.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def random_uint64(seed: int, count: int) -> np.ndarray:
    """Generate deterministic pseudo-random 64-bit values from a seed."""
    return splitmix64(
        np.arange(1, count + 1, dtype=np.uint64) * HASH_BASE + np.uint64(seed % 2**64)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs over which all columns are constant."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def expand_ranges(
    starts: np.ndarray | int, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate integer ranges, returning each element's range index and value."""
    offsets = lengths_to_offsets(lengths)
    range_ids = offsets_to_segment_ids(offsets)
    return range_ids, np.arange(offsets[-1]) + (starts - offsets[:-1])[range_ids]


def iter_weighted_slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most `max_weight`. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort unsigned hashes in ascending order, returning the sorted hashes and their original indices.

    Sorting values is several times faster than argsort, so each index is packed into the low bits of
    its hash. A second sort fixes the order of the rare hashes that differ only in those bits.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = np.left_shift(hashes, np.uint64(64 - 8 * hashes.itemsize))
    packed &= ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    indices = np.bitwise_and(packed, index_mask, out=packed).view(np.int64)
    sorted_hashes = hashes[indices]
    if (sorted_hashes[1:] >= sorted_hashes[:-1]).all():
        return sorted_hashes, indices
    corrected_order = np.argsort(sorted_hashes, kind="stable")
    return sorted_hashes[corrected_order], indices[corrected_order]


def sum_by_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum `values` by hash and return each element's group total, preserving the dtype of `values`."""
    sorted_hashes, indices = sort_hashes(hashes)
    offsets = find_run_offsets(sorted_hashes)
    totals = np.empty_like(values)
    totals[indices] = np.repeat(
        np.add.reduceat(values[indices], offsets[:-1], dtype=values.dtype),
        np.diff(offsets),
    )
    return totals


class HashIndex:
    """Lookup index over distinct, well-mixed hashes. A bit filter rejects most misses before the binary search."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes)
        self._sorted = hashes[self._order]
        bits = min(24, len(hashes).bit_length() + 6)
        self._shift = np.uint64(64 - bits)
        self._filter = np.zeros(2**bits, bool)
        self._filter[self._sorted >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matches in `hashes` and their indices in the original indexed array."""
        candidates = np.flatnonzero(
            self._filter[(hashes >> self._shift).view(np.int64)]
        )
        positions = np.minimum(
            np.searchsorted(self._sorted, hashes[candidates]), len(self._sorted) - 1
        )
        is_match = self._sorted[positions] == hashes[candidates]
        return candidates[is_match], self._order[positions[is_match]]


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def list_array(row_ids: np.ndarray, n_rows: int, values: pa.Array) -> pa.ListArray:
    """Build an Arrow array of `n_rows` lists, given each value's row index in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_ids, np.arange(n_rows + 1)).astype(np.int32), values
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array whose elements hold the bytes of consecutive segments of `values`."""
    byte_width = values.itemsize * int(np.prod(values.shape[1:]))
    offsets_buffer = (
        pa.array(np.asarray(offsets) * byte_width).cast(pa.int32()).buffers()[1]
    )
    data = pa.py_buffer(np.ascontiguousarray(values).reshape(-1).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data]
    )


def unpack_binary_array(
    array: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a string or binary array without nulls. The inverse of `binary_array`."""
    array = array.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    _, offsets_buffer, data = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
