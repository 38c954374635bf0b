"""Vectorized helpers for ragged NumPy and Arrow arrays, used to avoid per-row loops inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# An odd 64-bit multiplier with well-distributed bits: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to unsigned 64-bit values."""
    values = values * GOLDEN_RATIO_64
    values ^= values >> np.uint64(32)
    values *= GOLDEN_RATIO_64
    values ^= values >> np.uint64(29)
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups of the given sizes, followed by the total size."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Return the group ID of each element, for consecutive groups of the given sizes."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(mark_run_starts(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative integers and return the sorted keys with their original indices.

    Sorting keys with their indices packed into the low bits is several times faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = keys.astype(np.int64) << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the sliding-window minimum in a logarithmic number of passes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``; an oversized element gets its own."""
    offsets, start = counts_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping and adjacent spans within each group, and return sorted ``(group_ids, starts, ends)``."""
    stride = int(ends.max(initial=0)) + 1
    group_offsets = group_ids.astype(np.int64) * stride
    starts = np.sort(starts + group_offsets)
    ends = np.sort(ends + group_offsets)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    group_ids, starts = np.divmod(starts[is_new_span], stride)
    return group_ids, starts, ends[np.roll(is_new_span, -1)] - group_ids * stride


def to_list_array(counts: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class HashSet:
    """A set of uniformly distributed 64-bit hashes with bulk lookup. A prefix bitmap filters out most non-members."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        prefix_bits = min(len(self.hashes).bit_length() + 5, 24)
        self._shift = np.uint64(64 - prefix_bits)
        self._present = np.zeros(1 << prefix_bits, bool)
        self._present[self.hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matches in ``hashes`` and their corresponding indices in ``self.hashes``."""
        candidate_indices = np.flatnonzero(
            self._present[(hashes >> self._shift).view(np.int64)]
        )
        set_indices = np.searchsorted(self.hashes, hashes[candidate_indices]).clip(
            max=len(self.hashes) - 1
        )
        is_match = self.hashes[set_indices] == hashes[candidate_indices]
        return candidate_indices[is_match], set_indices[is_match]


def mark_duplicates(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of each hash's first occurrence and of all duplicated hashes. Expects uniformly distributed input."""
    sorted_hashes = np.sort(hashes)
    duplicate_indices, group_ids = HashSet(
        sorted_hashes[~mark_run_starts(sorted_hashes)]
    ).find(hashes)
    is_duplicated = np.zeros(len(hashes), bool)
    is_duplicated[duplicate_indices] = True
    is_first = ~is_duplicated
    is_first[duplicate_indices[np.unique(group_ids, return_index=True)[1]]] = True
    return is_first, is_duplicated
