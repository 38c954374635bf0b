"""Shared helpers for the two passage deduplication methods: minimizers and shuffling text segments into buckets.

A window's minimizer is the smallest hash among its short n-grams. Identical windows have the same minimizer, so
only windows that share one need to be compared. Adjacent windows usually share a minimizer as well.

Two measures prevent task skew from a very common passage, such as one quoted by a third of all documents. Hot
n-grams rank after all others, so a window that extends past the passage takes its minimizer from the surrounding
text. The segments inside the passage are then identical, so each block shuffles the text of only its earliest copy.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidmatch.llm.arrays import (
    HashSet,
    mark_run_starts,
    merge_spans,
    mix64,
    counts_to_offsets,
    find_runs,
    sliding_min,
)
from aidmatch.llm.buckets import (
    BucketShuffle,
    iter_chunks,
    row_key,
    materialize_and_clean_shuffle,
    unpack_packets,
)
from aidmatch.llm.texts import TextBuffer, unique_column_name

# A [start, end) span of a document, its size in bytes, and the key of the group of segments to compare it with.
SEGMENT_DTYPE = np.dtype(
    [
        ("group", "u8"),
        ("doc_id", "i8"),
        ("row_key", "i8"),
        ("start", "i4"),
        ("end", "i4"),
        ("size", "i4"),
    ]
)
HOT_FLAG = np.uint64(1 << 63)
_SAMPLE_STRIDE = 256
_HOT_GRAM_MIN_SAMPLES = 4
_MAX_HOT_GRAMS = 2**20

# Takes segments sorted by (group, doc_id) and their strings. Yields (segment index, start, end) arrays
# for the spans that also occur in earlier segments.
DuplicateSearchFn = Callable[
    [np.ndarray, pa.Array], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]
]


class SuperKmers(NamedTuple):
    """Runs of consecutive windows that share a minimizer: text index, first window, window count and minimizer."""

    texts: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray
    minimisers: np.ndarray


def find_hot_grams(
    df: DataFrame, gram_hash_fn: Callable[[TextBuffer], np.ndarray]
) -> Broadcast:
    """Broadcast the hashes of n-grams with roughly 1,000 or more occurrences, limited to the 2^20 most frequent.

    Frequencies are estimated by sampling positions across all texts. The set is only used to reduce bucket
    skew and does not affect the results.
    """

    def sample_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch):
                grams = gram_hash_fn(TextBuffer.of(chunk["text"]))
                rng = np.random.default_rng(abs(chunk["row_key"][0].as_py()))
                positions = rng.integers(
                    max(len(grams), 1), size=len(grams) // _SAMPLE_STRIDE
                )
                yield pa.record_batch({"gram": grams[positions].view(np.int64)})

    counts_df = (
        df.mapInArrow(sample_grams, "gram long")
        .groupBy("gram")
        .count()
        .filter(F.col("count") >= _HOT_GRAM_MIN_SAMPLES)
    )
    hot_grams = (
        counts_df.orderBy(F.desc("count"))
        .limit(_MAX_HOT_GRAMS)
        .toArrow()["gram"]
        .to_numpy()
    )
    return df.sparkSession.sparkContext.broadcast(hot_grams.view(np.uint64))


def split_super_kmers(
    grams: np.ndarray,
    offsets: np.ndarray,
    window: int,
    gram_size: int,
    hot_grams: HashSet,
) -> SuperKmers:
    """Split the texts starting at ``offsets`` into super-k-mers. Hot minimizers have ``HOT_FLAG`` set."""
    ranks = grams >> np.uint64(1)
    ranks[hot_grams.find(grams)[0]] |= HOT_FLAG
    minimizers = sliding_min(ranks, window - gram_size + 1)
    is_run_start = mark_run_starts(minimizers)
    window_limits = offsets[1:] - window + 1
    boundaries = np.concatenate([offsets, window_limits])
    is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(is_run_start))]] = (
        True
    )
    run_starts = np.flatnonzero(is_run_start)
    counts = np.diff(run_starts, append=len(is_run_start))
    text_ids = np.repeat(
        np.arange(len(window_limits)), np.diff(np.searchsorted(run_starts, offsets))
    )
    in_bounds = run_starts < window_limits[text_ids]
    return SuperKmers(
        text_ids[in_bounds],
        run_starts[in_bounds],
        counts[in_bounds],
        minimizers[run_starts[in_bounds]],
    )


def _is_later_duplicate(segments: np.ndarray, strings: pa.Array) -> np.ndarray:
    codes = strings.dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(segments), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, np.ascontiguousarray(segments["doc_id"]))
    return segments["doc_id"] > min_doc_ids[codes]


def pack_segments(
    segments: np.ndarray, strings: pa.Array, shuffle: BucketShuffle
) -> pa.Table:
    """Pack segments for the shuffle, bucketed by group.

    An exact copy of an earlier document's segment is already known to be a duplicate and is not needed to
    detect others. It is sent to an arbitrary bucket with size 0 and without its string.
    """
    is_duplicate = _is_later_duplicate(segments, strings)
    segments["size"][is_duplicate] = 0
    shuffle_keys = np.where(
        is_duplicate,
        (segments["row_key"] + segments["start"]).view(np.uint64),
        segments["group"],
    )
    return shuffle.pack(
        segments,
        mix64(shuffle_keys),
        strings.take(pa.array(np.arange(len(segments)), mask=is_duplicate)),
    )


def _filter_multi_doc_groups(segments: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Filter ``indices``, which must be sorted by (group, doc_id), to groups that span multiple documents."""
    starts, sizes = find_runs(segments["group"][indices])
    doc_ids = segments["doc_id"][indices]
    return indices[np.repeat(doc_ids[starts] != doc_ids[starts + sizes - 1], sizes)]


def with_repeats(
    docs: DataFrame,
    packets_df: DataFrame,
    shuffle: BucketShuffle,
    search_fn: DuplicateSearchFn,
) -> DataFrame:
    """Add a ``removed`` column with the merged ``(start, end)`` spans of exact duplicates and ``search_fn`` matches."""

    def search_bucket(bucket: pa.Table) -> pa.Table:
        segments = unpack_packets(bucket["records"], SEGMENT_DTYPE)
        strings = TextBuffer(
            unpack_packets(bucket["strings"], np.uint8),
            counts_to_offsets(segments["size"]),
        ).to_arrow()
        order = np.lexsort((segments["doc_id"], segments["group"]))
        candidates = _filter_multi_doc_groups(
            segments, order[segments["size"][order] > 0]
        )
        is_duplicate = _is_later_duplicate(
            segments[candidates], strings.take(candidates)
        )
        duplicates = np.append(
            np.flatnonzero(segments["size"] == 0), candidates[is_duplicate]
        )
        candidates = _filter_multi_doc_groups(segments, candidates[~is_duplicate])
        matches = [
            (
                duplicates,
                np.zeros_like(duplicates),
                (segments["end"] - segments["start"])[duplicates],
            )
        ]
        matches += [
            (candidates[idx], start, end)
            for idx, start, end in search_fn(
                segments[candidates], strings.take(candidates)
            )
        ]
        segment_idx, starts, ends = map(np.concatenate, zip(*matches, strict=True))
        row_keys, row_idx = np.unique(
            segments["row_key"][segment_idx], return_inverse=True
        )
        row_idx, starts, ends = merge_spans(
            row_idx,
            starts + segments["start"][segment_idx],
            ends + segments["start"][segment_idx],
        )
        return pa.table({"row_key": row_keys[row_idx], "start": starts, "end": ends})

    spans_df = shuffle.gather(
        packets_df, search_bucket, "row_key long, start long, end long"
    )
    agg_exprs = (
        F.sort_array(F.collect_list(col_name)).alias(col_name)
        for col_name in ("start", "end")
    )
    grouped_df = spans_df.groupBy("row_key").agg(*agg_exprs)
    # With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
    merged_starts = F.filter(
        "start", lambda start, i: F.coalesce(start > F.get("end", i - 1), F.lit(True))
    )
    merged_ends = F.filter(
        "end", lambda end, i: F.coalesce(F.get("start", i + 1) > end, F.lit(True))
    )
    spans_type = "array<struct<start: int, end: int>>"
    join_key = unique_column_name(docs, "row_key")
    merged_df = grouped_df.select(
        F.col("row_key").alias(join_key),
        F.arrays_zip(merged_starts, merged_ends).cast(spans_type).alias("removed"),
    )
    joined_df = (
        docs.drop("removed")
        .withColumn(join_key, row_key())
        .join(
            materialize_and_clean_shuffle(merged_df, "repeats").hint("merge"),
            join_key,
            "left",
        )
    )
    return joined_df.drop(join_key).withColumn(
        "removed", F.coalesce("removed", F.array().cast(spans_type))
    )


def flatten_spans(removed: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a batch of the ``removed`` column into ``(row, start, end)`` arrays."""
    rows = np.repeat(np.arange(len(removed)), removed.value_lengths().to_numpy())
    return rows, *(field.to_numpy() for field in removed.flatten().flatten())
