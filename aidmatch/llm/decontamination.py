"""Detect benchmark passages in training documents with spaced-seed hashing, tolerating some word substitutions.

A seed hashes five words selected by a fixed mask and ignores the words between them. Documents are joined to the
benchmark on seed hash, and each hit is verified by comparing the surrounding words.

A document overlaps an item if an ungapped alignment matches at least 13 of 16 consecutive words. Items shorter
than 16 words are compared in full, allowing two mismatches from 12 words and one from 8 words.
The masks are lossless: for any allowed placement of mismatches, at least one seed still matches.

In scripts written without spaces, such as Chinese, Japanese and Thai, each character counts as a word.
"""

from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidmatch.llm.arrays import (
    HashSet,
    to_list_array,
    to_struct_array,
    merge_spans,
    counts_to_group_ids,
    slice_by_weight,
    concat_ranges,
    find_runs,
)
from aidmatch.llm.texts import (
    Kernel,
    WordSpans,
    annotate,
    hash_grams,
    unique_column_name,
    valid_utf8_text,
)
from aidmatch.sources.scratch import materialize

# Offsets of the words hashed by each seed, relative to its first word.
SEED_MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 5, 6))
WINDOW_WORDS = 16
_HITS_PER_BATCH = 2**15


def min_matching_words(item_word_counts: np.ndarray) -> np.ndarray:
    """Return the number of words that must match within a window, given each item's length."""
    window_sizes = np.clip(item_word_counts, len(SEED_MASKS[0]), WINDOW_WORDS)
    return window_sizes - (window_sizes - 4) // 4


class SeedIndex:
    """The word hashes of a block of benchmark items, with an inverted index of seed positions for each mask."""

    def __init__(self, items: pa.Table):
        self._ids = items["item_id"].combine_chunks()
        words = WordSpans.normalized(
            items["text"].combine_chunks(), split_unspaced=True
        )
        self._hashes = words.hashes()
        self._offsets = words.offsets
        self._item = counts_to_group_ids(words.counts)
        self._required = min_matching_words(words.counts)
        self._tables = []
        for mask in SEED_MASKS:
            positions = concat_ranges(
                words.offsets[:-1], np.maximum(words.counts - mask[-1], 0)
            )
            seeds = hash_grams(self._hashes, mask)[positions]
            order = np.argsort(seeds)
            self._tables.append(
                (mask, HashSet(seeds), positions[order], *find_runs(seeds[order]))
            )

    def _verify(
        self,
        words: WordSpans,
        hashes: np.ndarray,
        doc_positions: np.ndarray,
        item_positions: np.ndarray,
    ) -> np.ndarray:
        """Verify seed hits and return the overlaps as rows of (document-item pair key, start word, exclusive end word)."""
        doc_idx = words.owners(doc_positions)
        item_idx = self._item[item_positions]
        window_offsets = np.arange(1 - WINDOW_WORDS, WINDOW_WORDS)
        doc_context = doc_positions[:, None] + window_offsets
        item_context = item_positions[:, None] + window_offsets
        is_match = hashes.take(doc_context, mode="clip") == self._hashes.take(
            item_context, mode="clip"
        )
        is_match &= (doc_context >= words.offsets[doc_idx, None]) & (
            doc_context < words.offsets[doc_idx + 1, None]
        )
        is_match &= (item_context >= self._offsets[item_idx, None]) & (
            item_context < self._offsets[item_idx + 1, None]
        )
        meets_threshold = (
            np.lib.stride_tricks.sliding_window_view(is_match, WINDOW_WORDS, 1).sum(2)
            >= self._required[item_idx, None]
        )
        col_idx = np.arange(len(window_offsets))
        is_match &= (col_idx >= meets_threshold.argmax(1)[:, None]) & (
            col_idx[::-1] >= meets_threshold[:, ::-1].argmax(1)[:, None]
        )
        starts = doc_context[:, 0] + is_match.argmax(1)
        ends = doc_context[:, -1] + 1 - is_match[:, ::-1].argmax(1)
        is_verified = meets_threshold.any(1)
        return np.array(
            merge_spans(
                (doc_idx * len(self._ids) + item_idx)[is_verified],
                starts[is_verified],
                ends[is_verified],
            )
        )

    def overlaps(self, strings: pa.Array) -> pa.ListArray:
        words = WordSpans.normalized(strings, split_unspaced=True)
        hashes = words.hashes()
        verified_spans = [np.zeros((3, 0), np.int64)]
        for mask, seeds, positions, run_starts, counts in self._tables:
            hits, seed_idx = seeds.find(hash_grams(hashes, mask))
            for chunk in slice_by_weight(counts[seed_idx], _HITS_PER_BATCH):
                candidate_counts = counts[seed_idx[chunk]]
                item_positions = positions[
                    concat_ranges(run_starts[seed_idx[chunk]], candidate_counts)
                ]
                verified_spans.append(
                    self._verify(
                        words,
                        hashes,
                        np.repeat(hits[chunk], candidate_counts),
                        item_positions,
                    )
                )
        pair_keys, starts, ends = merge_spans(*np.hstack(verified_spans))
        doc_idx, item_idx = np.divmod(pair_keys, max(len(self._ids), 1))
        spans = to_struct_array(
            item_id=self._ids.take(item_idx),
            start=words.texts.code_points(doc_idx, words.starts[starts]),
            end=words.texts.code_points(doc_idx, words.ends[ends - 1]),
            n_words=ends - starts,
        )
        return to_list_array(np.bincount(doc_idx, minlength=len(strings)), spans)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = 8 * 2**20
) -> DataFrame:
    """Add each document's ``overlaps`` with the ``benchmark`` items ``(item_id, text)`` and a ``contaminated`` flag.

    An overlap is ``(item_id, start, end, n_words)``, with offsets in document code points and an exclusive end.
    Case and punctuation are ignored. Null items and items under five words are too weak as evidence and never
    match; items with identical text are deduplicated to their smallest id.

    The benchmark is broadcast in blocks of about ``block_bytes``, regardless of its size. Documents are scanned once
    per block and materialized between scans. They are never shuffled, so frequent seeds cannot cause task skew.
    """
    items = benchmark.groupBy(valid_utf8_text().alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    num_blocks = max(
        1,
        ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes),
    )
    id_type = items.schema["item_id"].dataType.simpleString()
    overlaps_type = (
        f"array<struct<item_id: {id_type}, start: int, end: int, n_words: int>>"
    )
    block_overlaps_col = unique_column_name(docs, "found")

    def search_block(docs: DataFrame, block_id: int) -> DataFrame:
        block_items = items.filter(
            F.pmod(F.xxhash64("text"), F.lit(num_blocks)) == block_id
        ).toArrow()
        broadcast_items = docs.sparkSession.sparkContext.broadcast(block_items)
        docs = materialize(docs, "searched") if block_id else docs

        def make_kernel() -> Kernel:
            index = SeedIndex(broadcast_items.value)
            return lambda strings: [index.overlaps(strings)]

        annotated = annotate(
            docs,
            make_kernel,
            f"{block_overlaps_col} {overlaps_type}",
            valid_utf8_text(),
        )
        return annotated.withColumn(
            "overlaps", F.sort_array(F.concat("overlaps", block_overlaps_col))
        ).drop(block_overlaps_col)

    annotated = reduce(
        search_block,
        range(num_blocks),
        docs.drop("overlaps").withColumn("overlaps", F.array().cast(overlaps_type)),
    )
    return annotated.drop("contaminated").withColumn(
        "contaminated", F.size("overlaps") > 0
    )
