"""Index-level and answer-level skipping for the exact set similarity join, run locally within a task.

Both follow "Leveraging Set Relations in Exact Set Similarity Join" (Wang, Qin, Lin, Zhang and Chang, 2017).
Thresholds are integer percentages, so all comparisons use integer arithmetic.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from aidmatch.llm.arrays import (
    counts_to_offsets,
    counts_to_group_ids,
    slice_by_weight,
    concat_ranges,
    find_runs,
)

# A cluster's id is the key of one of its sets. This is the key of the empty set, which belongs to no cluster.
NO_CLUSTER = 0
_PAIRS_PER_BATCH = 2**20
_TOKENS_PER_BATCH = 2048


def _isin_sorted(sorted_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return (
        sorted_tokens.take(np.searchsorted(sorted_tokens, tokens), mode="clip")
        == tokens
    )


class SetFamily(NamedTuple):
    """Similar sets, delta-encoded as a pivot set and each member's symmetric difference from it, concatenated."""

    pivot: np.ndarray
    differences: np.ndarray
    n_differences: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray, counts: np.ndarray) -> Self:
        """Build a family from concatenated sorted sets. The pivot is the set with the least total difference from the rest."""
        _, inverse, token_frequencies = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        sets = np.split(tokens, counts_to_offsets(counts)[1:-1])
        pivot = sets[
            np.bincount(
                counts_to_group_ids(counts),
                2 * token_frequencies[inverse] - len(counts),
            ).argmax()
        ]
        differences = [
            np.setxor1d(member, pivot, assume_unique=True) for member in sets
        ]
        return cls(
            pivot,
            np.concatenate(differences),
            np.array([len(difference) for difference in differences]),
        )

    def _signs(self) -> np.ndarray:
        """Return 1 for each difference token that is only in the member, and -1 for each that is only in the pivot."""
        return np.where(_isin_sorted(self.pivot, self.differences), -1, 1)

    def _gains(self, tokens: np.ndarray) -> np.ndarray:
        """Return each member's overlap with the sorted ``tokens`` minus the pivot's overlap with them."""
        deltas = self._signs() * _isin_sorted(tokens, self.differences)
        return np.bincount(
            counts_to_group_ids(self.n_differences), deltas, len(self.n_differences)
        )

    def _signs_by_member(self, tokens: np.ndarray) -> np.ndarray:
        in_tokens = _isin_sorted(tokens, self.differences)
        signs = np.zeros((len(self.n_differences), len(tokens)), np.float32)
        columns = np.searchsorted(tokens, self.differences[in_tokens])
        signs[counts_to_group_ids(self.n_differences)[in_tokens], columns] = (
            self._signs()[in_tokens]
        )
        return signs

    def overlaps(self, other: Self) -> np.ndarray:
        """Return the matrix of intersection sizes between this family's members and those of ``other``.

        Only the pivots are intersected in full. That yields this pivot's overlap with every member of ``other``,
        and each member's overlaps are then derived incrementally from the few tokens in which it differs.
        """
        pivot_overlaps = _isin_sorted(self.pivot, other.pivot).sum() + other._gains(
            self.pivot
        )
        overlaps = (pivot_overlaps + self._gains(other.pivot)[:, None]).astype(float)
        shared_differences = np.intersect1d(self.differences, other.differences)
        for start in range(0, len(shared_differences), _TOKENS_PER_BATCH):
            tokens = shared_differences[start : start + _TOKENS_PER_BATCH]
            overlaps += self._signs_by_member(tokens) @ other._signs_by_member(tokens).T
        return overlaps.astype(np.int64)


def meets_jaccard_threshold(
    overlaps: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray, threshold_pct: int
) -> np.ndarray:
    return 100 * overlaps >= threshold_pct * (sizes[:, None] + other_sizes - overlaps)


def label_bipartite_components(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and each non-isolated column with the smallest row index in its connected component."""
    row_labels = np.arange(len(adjacency))
    no_label = len(adjacency)
    while True:
        column_labels = np.where(adjacency, row_labels[:, None], no_label).min(axis=0)
        new_labels = np.minimum(
            row_labels, np.where(adjacency, column_labels, no_label).min(axis=1)
        )
        if (new_labels == row_labels).all():
            return row_labels, column_labels
        row_labels = new_labels[new_labels]


def build_prefix_index_entries(
    tokens: np.ndarray, counts: np.ndarray, sizes: np.ndarray, threshold_pct: int
) -> tuple[np.ndarray, ...]:
    """Return ``(token, size, max_match_size)`` entries for the prefixes of a family's sets, given only their shared ``tokens``.

    If a token is the first that two sets have in common, only the tokens from that position on can overlap. This
    gives an upper bound on the other set's size, ``max_match_size``, which decreases with the token's position. A
    family gets one entry per token, with the minimum size and the maximum bound over its sets.
    """
    size = np.repeat(sizes, counts)
    max_match_size = (np.repeat(counts, counts) - concat_ranges(0, counts)) * (
        100 + threshold_pct
    ) // threshold_pct - size
    prefix = np.flatnonzero(100 * max_match_size >= threshold_pct * size)
    prefix = prefix[np.argsort(tokens[prefix])]
    starts, _ = find_runs(tokens[prefix])
    return (
        tokens[prefix[starts]],
        np.minimum.reduceat(size[prefix], starts),
        np.maximum.reduceat(max_match_size[prefix], starts),
    )


def probe_posting_lists(
    tokens: np.ndarray,
    sizes: np.ndarray,
    max_match_sizes: np.ndarray,
    cluster_ids: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs of entries that share a token and satisfy each other's size bound, except within a cluster.

    Each posting list is split into blocks of equal cluster and size, each sorted by token position. An entry probes
    the blocks that precede it, or that precede its cluster if it has one. It skips blocks whose size exceeds its
    bound, and stops scanning the others at the first entry that fails the positional filter.
    """
    order = np.lexsort((-max_match_sizes, sizes, cluster_ids, tokens))
    tokens, sizes, max_match_sizes, cluster_ids = (
        column[order] for column in (tokens, sizes, max_match_sizes, cluster_ids)
    )
    list_start, (block_starts, block_sizes) = np.repeat(*find_runs(tokens)), find_runs(
        tokens, cluster_ids, sizes
    )
    probe_end = np.where(
        cluster_ids == NO_CLUSTER,
        np.arange(len(order)),
        np.repeat(*find_runs(tokens, cluster_ids)),
    )
    block_ids = counts_to_group_ids(block_sizes)
    probe_entries = np.flatnonzero(probe_end > list_start)
    position_keys = (block_ids << 32) - max_match_sizes
    for batch in slice_by_weight(
        (probe_end - list_start)[probe_entries], _PAIRS_PER_BATCH
    ):
        entries = probe_entries[batch]
        first_block = block_ids[list_start[entries]]
        n_blocks = block_ids[probe_end[entries] - 1] - first_block + 1
        probe = np.repeat(entries, n_blocks)
        block = concat_ranges(first_block, n_blocks)
        within_bound = sizes[block_starts[block]] <= max_match_sizes[probe]
        probe = probe[within_bound]
        block = block[within_bound]
        stop = np.minimum(
            np.searchsorted(position_keys, (block << 32) - sizes[probe], "right"), probe
        )
        n_candidates = stop - block_starts[block]
        yield order[np.repeat(probe, n_candidates)], order[
            concat_ranges(block_starts[block], n_candidates)
        ]
