"""Word-level substring deduplication: removes passages found in an earlier document, using super-k-mer partitioning.

Consecutive windows with the same minimizer are shuffled to that minimizer's bucket as a single segment, so each word
is shuffled about three times instead of once per window. Each bucket sorts its windows by their words, so duplicate
detection is exact: hashes are only used for partitioning.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidmatch.llm.arrays import (
    HashSet,
    mark_run_starts,
    merge_spans,
    counts_to_group_ids,
    slice_by_weight,
    concat_ranges,
    find_runs,
    sort_with_indices,
)
from aidmatch.llm.buckets import (
    BucketShuffle,
    to_record_array,
    iter_chunks,
    to_keyed_docs,
    pack_partitions,
)
from aidmatch.llm.passages import (
    SEGMENT_DTYPE,
    find_hot_grams,
    flatten_spans,
    pack_segments,
    split_super_kmers,
    with_repeats,
)
from aidmatch.llm.texts import (
    TextBuffer,
    WordSpans,
    annotate,
    hash_grams,
    is_space,
    text_or_empty,
)

# Long enough that unrelated texts rarely share a minimizer, so most segments never need to be compared.
_MINIMISER_WORDS = 8
_TEXT_BYTES_PER_BUCKET = 8 * 2**20
_SORT_BYTES = 2**20


def _pieces(
    chunk: pa.RecordBatch, window: int, gram: int, crowded: HashSet
) -> tuple[np.ndarray, pa.Array]:
    """Split a chunk of documents into super-k-mers, returning their segment records and whitespace-normalized text."""
    texts = TextBuffer.of(chunk["text"])
    words = WordSpans.spaced(texts)
    kmers = split_super_kmers(
        hash_grams(words.hashes(), range(gram)), words.offsets, window, gram, crowded
    )
    end_words = kmers.firsts + kmers.counts + window - 1
    is_whitespace = is_space(texts.data)
    extra_spaces = np.flatnonzero(is_whitespace[1:] & is_whitespace[:-1])
    normalized = TextBuffer(
        np.delete(
            np.where(is_whitespace, np.uint8(ord(" ")), texts.data), extra_spaces
        ),
        texts.offsets,
    )
    starts, ends = (
        pos - np.searchsorted(extra_spaces, pos)
        for pos in (words.starts[kmers.firsts], words.ends[end_words - 1])
    )
    records = to_record_array(
        SEGMENT_DTYPE,
        group=kmers.minimisers,
        doc_id=chunk["doc_id"].to_numpy()[kmers.texts],
        row_key=chunk["row_key"].to_numpy()[kmers.texts],
        start=kmers.firsts - words.offsets[kmers.texts],
        end=end_words - words.offsets[kmers.texts],
        size=ends - starts,
    )
    return records, normalized.slices(starts, ends)


def rank_windows(codes: np.ndarray, window: int) -> np.ndarray:
    """Rank the sliding windows of ``codes`` by prefix doubling. Two windows share a rank if and only if they are equal."""
    prefix_length = 1
    while prefix_length < window:
        step = min(prefix_length, window - prefix_length)
        pairs, order = sort_with_indices(
            codes[:-step] * (codes.max(initial=0) + 1) + codes[step:]
        )
        codes = np.empty(len(pairs), np.int64)
        codes[order] = np.cumsum(mark_run_starts(pairs)) - 1
        prefix_length += step
    return codes


def _find_duplicate_windows(
    pieces: np.ndarray, strings: pa.Array, window: int
) -> Iterator[tuple[np.ndarray, ...]]:
    starts, sizes = find_runs(pieces["group"])
    for groups in slice_by_weight(
        np.add.reduceat(pieces["size"], starts, dtype=np.int64), _SORT_BYTES
    ):
        batch = slice(starts[groups][0], (starts + sizes)[groups][-1])
        words = WordSpans.spaced(TextBuffer.of(strings[batch]))
        codes = (
            words.texts.slices(words.starts, words.ends)
            .dictionary_encode()
            .indices.to_numpy()
        )
        window_counts = words.counts - window + 1
        segment_ids = counts_to_group_ids(window_counts)
        positions = concat_ranges(words.offsets[:-1], window_counts)
        ranks = rank_windows(codes.astype(np.int64), window)[positions]
        doc_ids = pieces["doc_id"][batch][segment_ids]
        min_doc_ids = np.full(len(codes), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, ranks, doc_ids)
        is_duplicate = doc_ids > min_doc_ids[ranks]
        span_starts = (positions - words.offsets[segment_ids])[is_duplicate]
        yield merge_spans(
            segment_ids[is_duplicate] + batch.start, span_starts, span_starts + window
        )


def _remove_word_spans(strings: pa.Array, removed: pa.Array) -> list:
    texts, (row, start_word, end_word) = TextBuffer.of(strings), flatten_spans(removed)
    words = WordSpans.spaced(texts)
    starts = np.append(words.starts, len(texts.data))
    ends = np.minimum(starts[words.offsets[row] + end_word], texts.offsets[row + 1])
    kept_text = (
        texts.without(starts[words.offsets[row] + start_word], ends)
        .to_arrow()
        .view(pa.large_string())
    )
    return [
        words.counts,
        np.bincount(row, end_word - start_word, len(strings)),
        kept_text,
    ]


def remove_repeated_words(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word in a sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared verbatim. Duplicates are detected on the original input, and
    repeats within a single document are kept. Adds ``removed`` (maximal ``(start, end)`` spans of word indices),
    ``n_words``, ``n_removed`` and ``kept_text``, in which the remaining words keep their trailing whitespace.

    Documents with the same id are not deduplicated against each other. A document with a null id is left unchanged
    and does not affect other documents. A null text has no words.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    keyed_docs = to_keyed_docs(docs).filter(F.isnotnull("doc_id"))
    gram = min(_MINIMISER_WORDS, window)
    shuffle = BucketShuffle.for_texts(keyed_docs, _TEXT_BYTES_PER_BUCKET)
    hot_grams = find_hot_grams(
        keyed_docs,
        lambda texts: hash_grams(WordSpans.spaced(texts).hashes(), range(gram)),
    )

    def pack_batch(batch: pa.RecordBatch) -> pa.Table:
        hot_gram_set = HashSet(hot_grams.value)
        segments, strings = zip(
            *(
                _pieces(chunk, window, gram, hot_gram_set)
                for chunk in iter_chunks(batch)
            ),
            strict=True
        )
        return pack_segments(
            np.concatenate(segments), pa.concat_arrays(strings), shuffle
        )

    docs_with_spans = with_repeats(
        docs,
        pack_partitions(keyed_docs, pack_batch),
        shuffle,
        partial(_find_duplicate_windows, window=window),
    )
    schema = "n_words long, n_removed long, kept_text string"
    return annotate(
        docs_with_spans,
        lambda: _remove_word_spans,
        schema,
        text_or_empty(),
        F.col("removed"),
    )
