"""Word shingle sets, and a prefilter that prunes sets with too many shingles that occur in no other set."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aidmatch.llm.arrays import (
    mark_duplicates,
    mix64,
    counts_to_group_ids,
    concat_ranges,
    find_runs,
    sort_with_indices,
)
from aidmatch.llm.buckets import (
    PACKET_SCHEMA,
    BucketShuffle,
    to_record_array,
    iter_chunks,
    pack_partitions,
    unpack_packets,
)
from aidmatch.llm.texts import TextBuffer, WordSpans, between, hash_grams

_POSTING_DTYPE = np.dtype([("key", "u4"), ("set_key", "i8")])
_COUNT_DTYPE = np.dtype([("set_key", "i8"), ("count", "i4")])
# The empty set has this key but no postings, so it can serve as the sentinel for a shingle that occurs in multiple sets.
_MULTIPLE_SETS = 0


class ShingleSets(NamedTuple):
    """The size and hash of each text's shingle set, plus the concatenated shingle hashes of all sets."""

    sizes: np.ndarray
    keys: np.ndarray
    shingles: np.ndarray


def build_shingle_sets(strings: pa.Array, width: int) -> ShingleSets:
    """Build each text's set of ``width``-word shingles, with A-Z lowercased. A shorter non-empty text yields one shingle."""
    texts = TextBuffer.of(strings)
    words = WordSpans.spaced(
        TextBuffer(
            texts.data | between(texts.data, "A", "Z") * np.uint8(0x20), texts.offsets
        )
    )
    padded_offsets = words.offsets + (width - 1) * np.arange(len(words.offsets))
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = hash_grams(padded_hashes, range(width))[
        concat_ranges(padded_offsets[:-1], counts)
    ]
    text_ids = counts_to_group_ids(counts)
    is_first, _ = mark_duplicates(shingles + text_ids.view(np.uint64))
    shingles = shingles[is_first]
    text_ids = text_ids[is_first]
    keys = np.zeros(len(strings), np.uint64)
    np.add.at(keys, text_ids, mix64(shingles))
    return ShingleSets(
        np.bincount(text_ids, minlength=len(strings)), keys.view(np.int64), shingles
    )


def count_exclusive_shingles(
    docs: DataFrame, width: int, shuffle: BucketShuffle
) -> DataFrame:
    """Return ``(set_key, n_private)``, a lower bound on the number of each set's shingles that occur in no other set.

    Only shingles with even hashes are counted, which is enough to prune a typical document and halves the shuffle
    size. Each batch emits one posting per shingle, however many of its documents contain it.
    """

    def emit_postings(batch: pa.RecordBatch) -> pa.Table:
        sets = (
            build_shingle_sets(chunk["text"], width) for chunk in iter_chunks(batch)
        )
        sizes, keys, shingles = map(np.concatenate, zip(*sets, strict=True))
        is_sampled = np.repeat(mark_duplicates(keys.view(np.uint64))[0], sizes) & (
            shingles & np.uint64(1) == 0
        )
        shingles = shingles[is_sampled]
        set_keys = np.repeat(keys, sizes)[is_sampled]
        is_first, is_repeated = mark_duplicates(shingles)
        postings = to_record_array(
            _POSTING_DTYPE,
            key=shingles >> np.uint64(32),
            set_key=np.where(is_repeated, _MULTIPLE_SETS, set_keys),
        )
        return shuffle.pack(
            postings.compress(is_first), shingles[is_first] >> np.uint64(1)
        )

    def compute_partial_counts(bucket: pa.Table) -> pa.Table:
        postings = unpack_packets(bucket["records"], _POSTING_DTYPE)
        keys, order = sort_with_indices(postings["key"])
        set_keys, (starts, _) = postings["set_key"][order], find_runs(keys)
        min_set_key = np.minimum.reduceat(set_keys, starts)
        max_set_key = np.maximum.reduceat(set_keys, starts)
        set_keys, counts = np.unique(
            min_set_key[(min_set_key == max_set_key) & (min_set_key != _MULTIPLE_SETS)],
            return_counts=True,
        )
        return shuffle.pack(
            to_record_array(_COUNT_DTYPE, set_key=set_keys, count=counts), set_keys
        )

    def sum_counts(bucket: pa.Table) -> pa.Table:
        partial_counts = unpack_packets(bucket["records"], _COUNT_DTYPE)
        table = pa.table(
            {name: partial_counts[name].copy() for name in _COUNT_DTYPE.names}
        )
        totals = table.group_by("set_key", use_threads=False).aggregate(
            [("count", "sum")]
        )
        return totals.rename_columns({"count_sum": "n_private"})

    return shuffle.gather(
        shuffle.gather(
            pack_partitions(docs, emit_postings), compute_partial_counts, PACKET_SCHEMA
        ),
        sum_counts,
        "set_key long, n_private long",
    )
