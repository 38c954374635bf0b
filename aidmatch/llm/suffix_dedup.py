"""Exact substring deduplication across documents, using matching statistics on run-length BWT indexes.

The corpus is too large to index on one machine, so it is partitioned into small indexes without losing any match:

1. Each document emits postings for the minimisers of its windows. Windows whose minimiser occurs in no other
   document are filtered out.
2. All occurrences of a shared minimiser get the same anchor: a region of one document that contains it. A duplicated
   passage usually keeps its anchor across consecutive minimisers, so it is split into few segments.
3. Segments with the same anchor are shuffled to one bucket. They are variants of one passage, which gives long
   BWT runs. Segments from the earlier half of the documents are indexed and the rest are queried against them,
   recursively within each half. A duplicate starts wherever the matching statistic reaches the window length.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidmatch.llm.arrays import (
    HashSet,
    to_list_array,
    mark_run_starts,
    mix64,
    counts_to_group_ids,
    slice_by_weight,
    concat_ranges,
    find_runs,
    sort_with_indices,
)
from aidmatch.llm.buckets import (
    PACKET_SCHEMA,
    BucketShuffle,
    to_record_array,
    iter_chunks,
    to_keyed_docs,
    pack_partitions,
    materialize_and_clean_shuffle,
    unpack_packets,
)
from aidmatch.llm.passages import (
    HOT_FLAG,
    SEGMENT_DTYPE,
    find_hot_grams,
    flatten_spans,
    pack_segments,
    split_super_kmers,
    with_repeats,
)
from aidmatch.llm.run_index import RunLengthBWTIndex
from aidmatch.llm.texts import (
    TextBuffer,
    WordSpans,
    annotate,
    hash_grams,
    text_or_empty,
)

# A posting is a run of consecutive windows in a document, keyed first by a truncated minimiser hash, then by anchor.
_POSTING_DTYPE = np.dtype(
    [
        ("key", "u4"),
        ("row_key", "i8"),
        ("first", "i4"),
        ("count", "i4"),
        ("crowded", "?"),
    ]
)
_ANCHORED_POSTING_DTYPE = np.dtype(
    [("anchor", "u8"), ("row_key", "i8"), ("first", "i4"), ("count", "i4")]
)
_SEGMENT_PLAN_SCHEMA = (
    "row_key long, anchors array<long>, firsts array<long>, counts array<long>"
)
_TEXT_BYTES_PER_BUCKET = 16 * 2**20
_ANCHOR_BYTES = 512
_MAX_WINDOWS_PER_SEGMENT = 640
_INDEX_BYTES = 2**20


def _hash_byte_grams(texts: TextBuffer, gram: int) -> np.ndarray:
    return hash_grams(mix64(texts.eights()[:-8]), range(0, gram, 8))


def _build_postings(
    chunk: pa.RecordBatch, window: int, gram: int, crowded: HashSet
) -> tuple[np.ndarray, np.ndarray]:
    """Return postings and their partition keys. Hot minimisers are known to be shared, so they need no co-location."""
    texts = TextBuffer.of(chunk["text"])
    kmers = split_super_kmers(
        _hash_byte_grams(texts, gram), texts.offsets, window, gram, crowded
    )
    hashes = mix64(kmers.minimisers)
    row_keys = chunk["row_key"].to_numpy()[kmers.texts]
    postings = to_record_array(
        _POSTING_DTYPE,
        key=hashes >> np.uint64(32),
        row_key=row_keys,
        first=kmers.firsts - texts.offsets[kmers.texts],
        count=kmers.counts,
        crowded=kmers.minimisers >= HOT_FLAG,
    )
    return postings, np.where(postings["crowded"], row_keys.view(np.uint64), hashes)


def _anchor_shared_postings(postings: np.ndarray) -> np.ndarray:
    """Keep postings whose key occurs in multiple documents and assign anchors. A hot minimiser is its own anchor."""
    hot_indices = np.flatnonzero(postings["crowded"])
    regular_indices = np.flatnonzero(~postings["crowded"])
    keys, order = sort_with_indices(postings["key"][regular_indices])
    regular_indices, (starts, sizes) = regular_indices[order], find_runs(keys)
    row_keys = postings["row_key"][regular_indices]
    is_shared = np.repeat(
        np.minimum.reduceat(row_keys, starts) != np.maximum.reduceat(row_keys, starts),
        sizes,
    )
    anchors = np.repeat(
        np.minimum.reduceat(
            row_keys + postings["first"][regular_indices] // _ANCHOR_BYTES, starts
        ),
        sizes,
    )
    shared_postings = postings.take(
        np.concatenate([regular_indices[is_shared], hot_indices])
    )
    anchors = np.concatenate([anchors[is_shared], postings["key"][hot_indices]])
    return to_record_array(
        _ANCHORED_POSTING_DTYPE,
        anchor=anchors,
        row_key=shared_postings["row_key"],
        first=shared_postings["first"],
        count=shared_postings["count"],
    )


def _merge_window_runs(bucket: pa.Table) -> pa.Table:
    """Merge each document's consecutive windows with the same anchor into segments of bounded length."""
    anchored = unpack_packets(bucket["records"], _ANCHORED_POSTING_DTYPE)
    anchored = anchored.take(np.lexsort((anchored["first"], anchored["row_key"])))
    # Deduplicate postings: a row that appears in several batches emits its windows once per batch.
    anchored = anchored.compress(
        mark_run_starts(anchored["row_key"], anchored["first"], anchored["anchor"])
    )
    cumulative_gaps = anchored["first"] - (
        np.cumsum(anchored["count"]) - anchored["count"]
    )
    run_starts, _ = find_runs(anchored["row_key"], anchored["anchor"], cumulative_gaps)
    windows_per_run = np.add.reduceat(anchored["count"], run_starts)
    segments_per_run = -(-windows_per_run // _MAX_WINDOWS_PER_SEGMENT)
    segments = anchored.take(np.repeat(run_starts, segments_per_run))
    window_offsets = concat_ranges(0, segments_per_run) * _MAX_WINDOWS_PER_SEGMENT
    row_starts, segments_per_row = find_runs(segments["row_key"])
    columns = {
        "anchors": segments["anchor"].astype(np.int64),
        "firsts": segments["first"] + window_offsets,
        "counts": np.minimum(
            np.repeat(windows_per_run, segments_per_run) - window_offsets,
            _MAX_WINDOWS_PER_SEGMENT,
        ),
    }
    list_columns = {
        name: to_list_array(segments_per_row, values)
        for name, values in columns.items()
    }
    return pa.table({"row_key": segments["row_key"][row_starts], **list_columns})


def _extract_segments(
    batch: pa.RecordBatch, window: int
) -> tuple[np.ndarray, pa.Array]:
    texts = TextBuffer.of(batch["text"])
    row_indices = counts_to_group_ids(batch["anchors"].value_lengths().to_numpy())
    anchors, starts, counts = (
        batch[name].flatten().to_numpy() for name in ("anchors", "firsts", "counts")
    )
    ends = starts + counts + window - 1
    id_columns = {
        name: batch[name].to_numpy()[row_indices] for name in ("doc_id", "row_key")
    }
    segments = to_record_array(
        SEGMENT_DTYPE,
        group=anchors,
        start=starts,
        end=ends,
        size=ends - starts,
        **id_columns
    )
    # A segment can extend past the end of its text only after a row key collision.
    in_bounds = ends <= texts.lengths[row_indices]
    return segments[in_bounds], texts.slices(
        (texts.offsets[row_indices] + starts)[in_bounds],
        (texts.offsets[row_indices] + ends)[in_bounds],
    )


def _bisect_groups(pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(start, middle, end)`` indices that recursively split each group's segments into earlier and later documents.

    Every pair of documents in a group is separated by exactly one of these splits.
    """
    doc_starts, _ = find_runs(pieces["group"], pieces["doc_id"])
    bounds, (_, docs_per_group) = np.append(doc_starts, len(pieces)), find_runs(
        pieces["group"][doc_starts]
    )
    rank = concat_ranges(0, docs_per_group)
    midpoints = np.flatnonzero(rank)
    half_sizes = (rank & -rank)[midpoints]
    remaining_docs = (np.repeat(docs_per_group, docs_per_group) - rank)[midpoints]
    return (
        bounds[midpoints - half_sizes],
        bounds[midpoints],
        bounds[midpoints + np.minimum(half_sizes, remaining_docs)],
    )


def _find_long_matches(
    pieces: np.ndarray, strings: pa.Array, window: int
) -> Iterator[tuple[np.ndarray, ...]]:
    starts, middles, ends = _bisect_groups(pieces)
    offsets = TextBuffer.of(strings).offsets
    for batch_slice in slice_by_weight(offsets[ends] - offsets[starts], _INDEX_BYTES):
        n_earlier = (middles - starts)[batch_slice]
        n_later = (ends - middles)[batch_slice]
        earlier_indices = concat_ranges(starts[batch_slice], n_earlier)
        later_indices = concat_ranges(middles[batch_slice], n_later)
        index = RunLengthBWTIndex(
            TextBuffer.of(strings.take(earlier_indices)), counts_to_group_ids(n_earlier)
        )
        patterns = TextBuffer.of(strings.take(later_indices))
        matches = WordSpans.marked(
            patterns,
            index.matching_statistics(patterns, counts_to_group_ids(n_later), window)
            == window,
        )
        pattern_offsets = np.repeat(patterns.offsets[:-1], matches.counts)
        yield np.repeat(
            later_indices, matches.counts
        ), matches.starts - pattern_offsets, matches.ends - pattern_offsets + window - 1


def _remove_byte_spans(strings: pa.Array, removed: pa.Array) -> list[pa.Array]:
    texts, (row_indices, starts, ends) = TextBuffer.of(strings), flatten_spans(removed)
    return [
        texts.without(
            texts.offsets[row_indices] + starts, texts.offsets[row_indices] + ends
        ).to_arrow()
    ]


def remove_repeated_bytes(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every substring of ``window`` bytes that also occurs in a document with a smaller ``doc_id``.

    Matches are computed on the original input and never span documents; repeats within one document are kept.
    Adds ``removed`` (maximal ``(start, end)`` spans of UTF-8 bytes) and ``kept_bytes``, which is binary because
    a span may end inside a multi-byte character.

    Documents with the same id are not deduplicated against each other. Documents with a null id are excluded
    from matching. Null text is treated as empty.
    """
    if window < 16:
        raise ValueError("window must be at least 16 bytes")
    keyed_docs = to_keyed_docs(docs).filter(F.isnotnull("doc_id"))
    gram = 8 * min(window // 16, 4)
    shuffle = BucketShuffle.for_texts(keyed_docs, _TEXT_BYTES_PER_BUCKET)
    hot_grams = find_hot_grams(keyed_docs, lambda texts: _hash_byte_grams(texts, gram))

    def emit_postings(batch: pa.RecordBatch) -> pa.Table:
        hot_gram_set = HashSet(hot_grams.value)
        postings, partition_keys = zip(
            *(
                _build_postings(chunk, window, gram, hot_gram_set)
                for chunk in iter_chunks(batch)
            ),
            strict=True
        )
        return shuffle.pack(np.concatenate(postings), np.concatenate(partition_keys))

    def assign_anchors(bucket: pa.Table) -> pa.Table:
        anchored = _anchor_shared_postings(
            unpack_packets(bucket["records"], _POSTING_DTYPE)
        )
        return shuffle.pack(anchored, anchored["row_key"])

    segment_plans = shuffle.gather(
        shuffle.gather(
            pack_partitions(keyed_docs, emit_postings), assign_anchors, PACKET_SCHEMA
        ),
        _merge_window_runs,
        _SEGMENT_PLAN_SCHEMA,
    )
    candidate_docs = keyed_docs.join(
        materialize_and_clean_shuffle(segment_plans, "pieces").hint("merge"), "row_key"
    )
    packed_segments = pack_partitions(
        candidate_docs,
        lambda batch: pack_segments(*_extract_segments(batch, window), shuffle),
    )
    docs_with_spans = with_repeats(
        docs, packed_segments, shuffle, partial(_find_long_matches, window=window)
    )
    return annotate(
        docs_with_spans,
        lambda: _remove_byte_spans,
        "kept_bytes binary",
        text_or_empty(),
        F.col("removed"),
    )
