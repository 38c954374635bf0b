import hashlib
import random
from collections.abc import Sequence
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aidmatch.llm import buckets, queries, statements, substring_dedup, suffix_dedup
from aidmatch.llm.run_index import RunLengthBWTIndex
from aidmatch.llm.substring_dedup import remove_repeated_words
from aidmatch.llm.suffix_dedup import remove_repeated_bytes
from aidmatch.llm.texts import TextBuffer
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    Row,
    assert_matches_sql,
    apply_random_edits,
    create_documents_df,
    read_document_rows,
    build_rows_with_edge_cases,
    words,
)

STRINGS = st.lists(
    st.tuples(st.integers(0, 2), st.text("ab\x00", max_size=20)), min_size=1, max_size=6
)


def compute_reference_keep_masks(
    docs: list[tuple[int | None, Sequence]], window: int
) -> list[list[bool]]:
    """Return a boolean mask per document indicating which tokens (words or bytes) are kept."""
    docs_with_ids = [doc for doc in docs if doc[0] is not None]
    min_doc_id_by_window = {}
    for doc_id, tokens in sorted(docs_with_ids, key=lambda doc: doc[0]):
        for start in range(len(tokens) - window + 1):
            min_doc_id_by_window.setdefault(tokens[start : start + window], doc_id)
    masks = [[True] * len(tokens) for _, tokens in docs]
    for (doc_id, tokens), mask in zip(docs, masks, strict=True):
        for start in range(len(tokens) - window + 1):
            if (
                doc_id is not None
                and min_doc_id_by_window[tokens[start : start + window]] < doc_id
            ):
                mask[start : start + window] = [False] * window
    return masks


def get_removed_spans(mask: list[bool]) -> tuple[tuple[int, int], ...]:
    removed_runs = (
        list(positions)
        for is_kept, positions in groupby(range(len(mask)), mask.__getitem__)
        if not is_kept
    )
    return tuple((positions[0], positions[-1] + 1) for positions in removed_runs)


def build_overlapping_rows() -> list[Row]:
    """Build edited excerpts of a few sources, periodic texts, and a passage frequent enough to be a hot key."""
    rng = random.Random(12)
    sources = [words(rng, 400) for _ in range(3)]
    boilerplate = words(rng, 56)
    long_doc_words = words(rng, 40_000)
    texts = [
        rng.choice([" ", "\n", " \t "]).join(
            apply_random_edits(rng, source[start : start + 160], n % 4).split()
        )
        for n, source in enumerate(sources * 20)
        for start in [rng.randrange(300)]
    ]
    texts += [
        " ".join(words(rng, n % 4) + boilerplate + words(rng, n % 3))
        for n in range(2500)
    ]
    texts += [" ".join(long_doc_words), apply_random_edits(rng, long_doc_words, 30)]
    texts += ["again " * 49, "again " * 50, "ab " * 900, "x" * 49, "x" * 50]
    rng.shuffle(texts)
    return build_rows_with_edge_cases(texts)


@settings(max_examples=300, deadline=None)
@given(STRINGS, STRINGS, st.integers(1, 9))
def test_matching_statistics_equal_longest_match_lengths(indexed, patterns, max_length):
    def to_columns(strings: list[tuple[int, str]]) -> tuple[TextBuffer, np.ndarray]:
        return TextBuffer.of(pa.array([text for _, text in strings])), np.array(
            [collection for collection, _ in strings]
        )

    def get_longest_match_length(collection: int, suffix: str) -> int:
        collection_texts = [
            text for text_collection, text in indexed if text_collection == collection
        ]
        return sum(
            any(suffix[: size + 1] in text for text in collection_texts)
            for size in range(min(len(suffix), max_length))
        )

    expected = [
        get_longest_match_length(collection, text[start:])
        for collection, text in patterns
        for start in range(len(text))
    ]
    assert (
        RunLengthBWTIndex(*to_columns(indexed))
        .matching_statistics(*to_columns(patterns), max_length)
        .tolist()
        == expected
    )


def test_duplicate_texts_add_no_bwt_runs():
    text = " ".join(words(random.Random(13), 200))
    single_index, duplicated_index = (
        RunLengthBWTIndex(
            TextBuffer.of(pa.array([text] * copies)), np.zeros(copies, int)
        )
        for copies in (1, 50)
    )
    assert single_index.n_runs == duplicated_index.n_runs


@pytest.mark.parametrize("window", [50, 3])
def test_removed_words_match_brute_force_reference(spark, window):
    rows = build_overlapping_rows()
    docs = [(doc_id, tuple((text or "").encode().split())) for doc_id, text in rows]
    expected = [
        (
            doc_id,
            len(mask),
            mask.count(False),
            get_removed_spans(mask),
            tuple(compress(tokens, mask)),
        )
        for (doc_id, tokens), mask in zip(
            docs, compute_reference_keep_masks(docs, window), strict=True
        )
    ]
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple(map(tuple, row.removed)),
            tuple(row.kept_text.encode().split()),
        )
        for row in remove_repeated_words(
            create_documents_df(spark, rows), window
        ).collect()
    ]
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize("window", [50, 17])
def test_removed_bytes_match_brute_force_reference(spark, window):
    rows = build_overlapping_rows()
    docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    masks = compute_reference_keep_masks(docs, window)
    expected = [
        (doc[0], get_removed_spans(mask), bytes(compress(doc[1], mask)))
        for doc, mask in zip(docs, masks, strict=True)
    ]
    actual = remove_repeated_bytes(create_documents_df(spark, rows), window).collect()
    assert_rows_equal(
        [
            (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept_bytes))
            for row in actual
        ],
        expected,
    )


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_multi_stage_shuffle_matches_direct_shuffle(spark, monkeypatch, remove):
    docs_df = create_documents_df(spark, build_overlapping_rows())
    expected = remove(docs_df).selectExpr("doc_id", "string(removed)").collect()
    monkeypatch.setattr(buckets, "_FAN_OUT", 2)
    assert_rows_equal(
        remove(docs_df).selectExpr("doc_id", "string(removed)"), map(tuple, expected)
    )


def test_word_removal_preserves_remaining_whitespace(spark):
    docs_df = create_documents_df(
        spark, [(1, "a b c"), (2, " Title\n\na  b\tc rest\nend a b c\n")]
    )
    assert (
        remove_repeated_words(docs_df, 3).filter("doc_id = 2").first().kept_text
        == " Title\n\nrest\nend "
    )


@pytest.mark.parametrize(
    ("module", "remove"),
    [(substring_dedup, remove_repeated_words), (suffix_dedup, remove_repeated_bytes)],
)
def test_shared_boilerplate_does_not_skew_buckets(
    spark, monkeypatch, configure, module, remove
):
    rng, bucket_sizes = random.Random(14), []
    boilerplate = words(rng, 12)
    texts = [
        " ".join(words(rng, 30) + boilerplate + words(rng, 30)) for _ in range(4000)
    ]

    def record_bucket_sizes(docs_df, payloads_df, *_):
        payload_size = F.octet_length("records") + F.coalesce(
            F.octet_length("strings"), F.lit(0)
        )
        bucket_sizes.extend(
            bucket_size
            for _, bucket_size in payloads_df.groupBy("bucket")
            .agg(F.sum(payload_size))
            .collect()
        )
        return docs_df.withColumn("removed", F.array())

    configure({"spark.sql.shuffle.partitions": "16"})
    monkeypatch.setattr(module, "with_repeats", record_bucket_sizes)
    remove(create_documents_df(spark, enumerate(texts * 2)))
    assert max(bucket_sizes) < 2 * sum(bucket_sizes) / 16


def test_repeated_words_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.repeated_words(spark, sample_dir), sample_dir, statements.REPEATED_WORDS
    )


def test_repeated_bytes_query_matches_reference_on_full_sample(spark, sample_dir):
    docs = [(doc_id, text.encode()) for doc_id, text in read_document_rows(sample_dir)]
    expected = [
        (
            doc_id,
            len(data),
            mask.count(False),
            len(get_removed_spans(mask)),
            hashlib.sha256(bytes(compress(data, mask))).hexdigest(),
        )
        for (doc_id, data), mask in zip(
            docs, compute_reference_keep_masks(docs, 50), strict=True
        )
    ]
    assert_rows_equal(queries.repeated_bytes(spark, sample_dir), expected)
