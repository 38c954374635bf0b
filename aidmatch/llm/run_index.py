"""A run-length compressed Burrows-Wheeler transform (BWT) with suffix array samples at run boundaries.

One index holds many independent collections of strings. Each collection has its own copy of the alphabet, which keeps
its suffixes contiguous and lets patterns for all collections be processed in a single vectorized pass.
"""

import numpy as np

from aidmatch.llm.arrays import (
    mark_run_starts,
    counts_to_offsets,
    find_runs,
    sort_with_indices,
)
from aidmatch.llm.texts import TextBuffer

# Byte values are shifted to 1-256, reserving 0 for the string terminator.
_ALPHABET_SIZE = 257
_INITIAL_PREFIX_LENGTH = 3


def build_suffix_array(text: np.ndarray, collection_ids: np.ndarray) -> np.ndarray:
    """Sort suffixes by collection and content, using prefix doubling on those that are still tied.

    A suffix ends at the next 0 terminator. Equal suffixes are ordered by position.
    """
    keys = collection_ids.astype(np.int64)
    unterminated = np.ones(len(text), bool)
    for depth in range(_INITIAL_PREFIX_LENGTH):
        symbols = np.roll(text, -depth) * unterminated
        keys = keys * _ALPHABET_SIZE + symbols
        unterminated = symbols > 0
    keys, suffixes = sort_with_indices(keys)
    rows = np.arange(len(text))
    ranks = np.empty(len(text), np.int64)
    depth = _INITIAL_PREFIX_LENGTH
    tied = suffixes
    is_group_start = mark_run_starts(keys) | ~unterminated[suffixes]
    while len(rows):
        ranks[tied] = np.maximum.accumulate(rows * is_group_start)
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        rows, tied = rows[is_tied], tied[is_tied]
        keys, order = sort_with_indices(ranks[tied] * len(text) + ranks[tied + depth])
        suffixes[rows] = tied = tied[order]
        is_group_start = mark_run_starts(keys)
        depth = 2 * depth
    return suffixes


class RunLengthBWTIndex:
    """An index of BWT runs, sorted by symbol and row, with the text that their suffix array samples refer to.

    The full suffix array and BWT are discarded after construction.
    """

    def __init__(self, strings: TextBuffer, collection_ids: np.ndarray):
        self._text = np.insert(
            strings.data.astype(np.uint16) + 1, strings.offsets[1:], 0
        )
        collection_ids = np.repeat(collection_ids, strings.lengths + 1)
        suffixes = build_suffix_array(self._text, collection_ids)
        bwt = (collection_ids * _ALPHABET_SIZE + np.roll(self._text, 1))[suffixes]
        starts, lengths = find_runs(bwt)
        symbols, order = sort_with_indices(bwt[starts])
        starts = starts[order]
        self._lengths = lengths[order]
        self._keys = np.append(
            symbols * len(self._text) + starts, np.iinfo(np.int64).max
        )
        # LF mapping (one backward step) of each run's first row.
        self._targets = counts_to_offsets(self._lengths)
        self._first_samples, self._last_samples = (
            np.append(suffixes[starts], 0),
            suffixes[starts + self._lengths - 1],
        )

    @property
    def n_runs(self) -> int:
        return len(self._lengths)

    def matching_statistics(
        self, patterns: TextBuffer, collection_ids: np.ndarray, max_length: int
    ) -> np.ndarray:
        """Return the length of the longest in-collection match starting at each pattern byte, up to ``max_length``.

        Each pattern is scanned right to left, tracking the BWT row and text position of a longest match. If the
        BWT has the next byte at that row, an LF step extends the match. Otherwise the search continues from the
        nearest row above or below that has the byte. Both rows are run boundaries, so their text positions are
        sampled, and the one with the longer common prefix is chosen.
        """
        text_length = len(self._text)
        statistics = np.zeros(len(patterns.data), np.int32)
        contexts = np.lib.stride_tricks.sliding_window_view(
            np.pad(self._text, (0, max_length)), max_length
        )

        def common_prefix_length(
            context: np.ndarray, samples: np.ndarray
        ) -> np.ndarray:
            is_mismatch = contexts[samples] != context
            is_mismatch[:, -1] = True
            return is_mismatch.argmax(axis=1)

        longest_first = np.argsort(-patterns.lengths, kind="stable")
        active_counts = np.searchsorted(
            -patterns.lengths[longest_first],
            -np.arange(patterns.lengths.max(initial=0)),
        )
        cursor = patterns.offsets[1:][longest_first]
        symbol_base = collection_ids[longest_first] * _ALPHABET_SIZE + 1
        row = position = length = np.zeros(len(cursor), np.int64)
        for n_active in active_counts.tolist():
            cursor = cursor[:n_active] - 1
            row = row[:n_active]
            position = position[:n_active]
            length = length[:n_active]
            key_base = (symbol_base[:n_active] + patterns.data[cursor]) * text_length
            run = np.searchsorted(self._keys, key_base + row, "right") - 1
            run_offset = key_base + row - self._keys[run]
            misses = np.flatnonzero((run_offset >= self._lengths[run]) | (length == 0))
            run_above, key_base, context, prev_length = (
                run[misses],
                key_base[misses],
                contexts[position[misses]],
                length[misses],
            )
            row = self._targets[run] + run_offset
            position = position - 1
            length = np.minimum(length + 1, max_length)
            if len(misses):
                pos_above = self._last_samples[run_above]
                pos_below = self._first_samples[run_above + 1]
                len_above = (
                    np.minimum(common_prefix_length(context, pos_above), prev_length)
                    + 1
                ) * ((run_above >= 0) & (self._keys[run_above] >= key_base))
                len_below = (
                    np.minimum(common_prefix_length(context, pos_below), prev_length)
                    + 1
                ) * (self._keys[run_above + 1] < key_base + text_length)
                row[misses] = np.minimum(
                    self._targets[run_above + 1] - (len_above > len_below),
                    text_length - 1,
                )
                position[misses], length[misses] = np.where(
                    len_above > len_below, pos_above, pos_below
                ) - 1, np.maximum(len_above, len_below)
            statistics[cursor] = length
        return statistics
