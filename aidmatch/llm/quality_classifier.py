"""Score document quality with a conditional random field (CRF) that labels each line as good or bad.

A line's label depends on its own features and on the features and labels of the adjacent lines. A document's
score is the length-weighted mean of its line marginals, i.e. the expected fraction of its text that is good.
Features come from the text only. Scoring takes a single pass with no shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidmatch.llm.arrays import (
    to_list_array,
    mark_run_starts,
    mix64,
    counts_to_group_ids,
    concat_ranges,
    find_runs,
)
from aidmatch.llm.crf import LinearChainCRF
from aidmatch.llm.texts import TextBuffer, WordSpans, annotate, between, text_or_empty

_NUM_FEATURES = 14
# Scaled-down features need larger weights, so regularization favors a line's own features over its neighbors'.
_NEIGHBOUR_SCALE = 0.1
_EXCERPT_LINES = 4
_EXCERPTS_PER_CHAIN = 4


class LineFeatures(NamedTuple):
    """The text index (``owners``), total word bytes (``lengths``) and feature vector of each non-blank line."""

    owners: np.ndarray
    lengths: np.ndarray
    features: np.ndarray


def _is_any_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == character for character in characters])


def extract_line_features(strings: pa.Array) -> LineFeatures:
    """Extract per-line features: character and word ratios, lengths, sentence shape and a duplicate-line flag."""
    texts = TextBuffer.of(strings)
    data, words = texts.data, WordSpans.spaced(texts)
    word_bounds = np.union1d(
        words.offsets, np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))
    )
    line_starts = word_bounds[:-1]
    n_words = np.diff(word_bounds)
    text_ids = words.owners(line_starts)
    line_ids = counts_to_group_ids(n_words)
    hashes = words.hashes()
    word_lengths = words.ends - words.starts
    byte_bounds = np.append(words.starts[line_starts], len(data))
    line_lengths = np.add.reduceat(word_lengths, line_starts)

    def ratio_per_line(
        mask: np.ndarray, bounds: np.ndarray, totals: np.ndarray
    ) -> np.ndarray:
        return np.minimum(
            np.diff(np.searchsorted(np.flatnonzero(mask), bounds)) / totals, 1
        )

    is_upper = between(data, "A", "Z")
    is_digit = between(data, "0", "9")
    is_letter = is_upper | between(data, "a", "z") | (data >= 0x80)
    is_plain_punct = _is_any_of(data, b".,;:")
    is_emphatic_punct = _is_any_of(data, b"!?")
    is_symbol = (data > 0x20) & ~(
        is_letter | is_digit | is_plain_punct | is_emphatic_punct
    )
    line_hashes = mix64(np.add.reduceat(hashes, line_starts) + text_ids.view(np.uint64))
    is_first_occurrence = np.zeros(len(line_starts), bool)
    is_first_occurrence[np.unique(line_hashes, return_index=True)[1]] = True
    features = np.column_stack(
        [
            *(
                ratio_per_line(mask, byte_bounds, line_lengths)
                for mask in (is_upper, is_digit)
            ),
            *(
                ratio_per_line(mask, byte_bounds, n_words)
                for mask in (is_plain_punct, is_emphatic_punct, is_symbol)
            ),
            ratio_per_line(~mark_run_starts(hashes, line_ids), word_bounds, n_words),
            ratio_per_line(
                ~mark_run_starts(
                    np.sort(line_ids << 32 | (hashes >> np.uint64(32)).view(np.int64))
                ),
                word_bounds,
                n_words,
            ),
            ratio_per_line(word_lengths <= 3, word_bounds, n_words),
            ratio_per_line(is_symbol[words.starts], word_bounds, n_words),
            np.minimum(line_lengths / n_words / 16, 1),
            np.minimum(np.log(n_words) / 5, 1),
            _is_any_of(data[words.ends[word_bounds[1:] - 1] - 1], b".?"),
            is_upper[words.starts[line_starts]],
            ~is_first_occurrence,
        ]
    )
    return LineFeatures(text_ids, line_lengths, features)


def _add_context_features(features: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Append a bias term, first-line and last-line flags, and the scaled features of the two adjacent lines.

    At a sequence boundary, the line's own features replace those of the missing neighbor.
    """
    indices = np.arange(len(is_first))
    is_last = np.roll(is_first, -1)
    neighbor_features = np.hstack(
        [features[indices - ~is_first], features[indices + ~is_last]]
    )
    return np.column_stack(
        [
            features,
            np.ones(len(is_first)),
            is_first,
            is_last,
            _NEIGHBOUR_SCALE * neighbor_features,
        ]
    )


def _sample_labelled_excerpts(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> pa.Table:
    """Return the ``quality`` label and line ``features`` of up to ``sample_size`` excerpts, in hash order."""

    def split_into_excerpts(strings: pa.Array) -> list[pa.Array]:
        lines = extract_line_features(strings)
        starts, sizes = find_runs(
            lines.owners, concat_ranges(0, find_runs(lines.owners)[1]) // _EXCERPT_LINES
        )
        excerpts = to_list_array(
            sizes * _NUM_FEATURES, lines.features.ravel().astype(np.float32)
        )
        return [
            to_list_array(
                np.bincount(lines.owners[starts], minlength=len(strings)), excerpts
            )
        ]

    valid_labels_df = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sampled_labels_df = valid_labels_df.orderBy(F.xxhash64("doc_id")).limit(sample_size)
    examples_df = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .distinct()
    )
    features_df = annotate(
        examples_df,
        lambda: split_into_excerpts,
        "excerpts array<array<float>>",
        text_or_empty(),
    )
    excerpts_df = features_df.select(
        "doc_id", "quality", F.posexplode("excerpts").alias("place", "features")
    )
    sampling_key = F.xxhash64("doc_id", "place", "features")
    return (
        excerpts_df.withColumn("lot", sampling_key)
        .orderBy("lot")
        .limit(sample_size)
        .toArrow()
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = 6000, penalty: float = 0.01
) -> LinearChainCRF:
    """Train the CRF on ``labels``, which maps ``doc_id`` to a ``quality`` of 0 or 1.

    ``sample_size`` bounds the training set: up to that many labeled IDs are sampled by hash, their texts are
    split into four-line excerpts, and up to that many excerpts are sampled. Null labels are ignored, and an ID
    with conflicting labels is treated as bad. With no training examples, every line gets probability 0.5.

    Lines inherit their document's label, with two adjustments. A bad document can contain good lines, such as a
    site header, so lines that an initial single-line model predicts as good are relabeled. Document labels also
    never show transitions between good and bad lines, so training sequences concatenate unrelated excerpts.
    """
    excerpts = _sample_labelled_excerpts(docs, labels, sample_size)
    feature_lists = excerpts["features"].combine_chunks()
    excerpt_ids = counts_to_group_ids(
        feature_lists.value_lengths().to_numpy() // _NUM_FEATURES
    )
    features = feature_lists.flatten().to_numpy().reshape(-1, _NUM_FEATURES)
    is_good = excerpts["quality"].to_numpy()[excerpt_ids] == 1
    single_line_starts = np.ones(len(excerpt_ids), bool)
    single_line_features = _add_context_features(features, single_line_starts)
    predicted_good = (
        LinearChainCRF.fit(
            single_line_features, single_line_starts, is_good, penalty
        ).marginals(single_line_features, single_line_starts)
        > 0.5
    )
    has_bad_line = np.bincount(excerpt_ids, ~predicted_good)[excerpt_ids] > 0
    is_first = mark_run_starts(excerpt_ids // _EXCERPTS_PER_CHAIN)
    return LinearChainCRF.fit(
        _add_context_features(features, is_first),
        is_first,
        is_good | (predicted_good & has_bad_line),
        penalty,
    )


def score_quality(
    docs: DataFrame, model: LinearChainCRF, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if ``score >= threshold``, else 0) and ``line_scores`` columns.

    ``line_scores`` holds the probability that each non-blank line is good. Texts with no such lines, including
    null and empty texts, score 0.
    """

    def score_batch(strings: pa.Array) -> list:
        lines = extract_line_features(strings)
        n_docs = len(strings)
        is_first = mark_run_starts(lines.owners)
        line_scores = model.marginals(
            _add_context_features(lines.features, is_first), is_first
        )
        weighted_sums, total_lengths = (
            np.bincount(lines.owners, factor * lines.lengths, n_docs)
            for factor in (line_scores, 1)
        )
        scores = np.minimum(weighted_sums / np.maximum(total_lengths, 1), 1)
        return [
            scores,
            scores >= threshold,
            to_list_array(np.bincount(lines.owners, minlength=n_docs), line_scores),
        ]

    return annotate(
        docs,
        lambda: score_batch,
        "score double, predicted int, line_scores array<double>",
        text_or_empty(),
    )
