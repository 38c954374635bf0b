import random
import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from aidmatch.llm import queries
from aidmatch.llm.corpus import SENTENCEPIECE_MODEL_FILE, resolve_tokenizer_path
from aidmatch.llm.token_counts import UnigramCounter, count_tokens
from tests.llm.corpora import (
    create_documents_df,
    generate_prose,
    read_document_rows,
    build_rows_with_edge_cases,
)

# Serialized protobuf for "trainer_spec { model_type: UNIGRAM }". Appending it to a model overrides the model type.
UNIGRAM_MODEL_TYPE_BYTES = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def unigram_model(tmp_path_factory) -> str:
    """Write the scored vocabulary as a unigram model that SentencePiece can run exactly, and return its path.

    Runs of spaces score -1e9 in the original file. That score is replaced because it would cause all other
    scores to be lost to rounding in SentencePiece's single-precision arithmetic.
    """
    model_bytes = (
        Path(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
        .read_bytes()
        .replace(struct.pack("<f", -1e9), struct.pack("<f", -9e4))
    )
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(model_bytes + UNIGRAM_MODEL_TYPE_BYTES)
    return str(path)


@pytest.fixture(scope="module")
def library(unigram_model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=unigram_model)


def enumerate_segmentations(word: str, pieces: dict[str, int]) -> list[list[str]]:
    if not word:
        return [[]]
    suffixes = filter(word.endswith, pieces)
    return [
        [*prefix_pieces, suffix]
        for suffix in suffixes
        for prefix_pieces in enumerate_segmentations(word.removesuffix(suffix), pieces)
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.text("ab", max_size=9),
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(-8, -1)),
)
def test_counts_match_brute_force_segmentation(word, multi_char_scores):
    scores = {"a": -2, "b": -2, **multi_char_scores}
    best_path = max(
        enumerate_segmentations(word, scores),
        key=lambda path: (sum(map(scores.get, path)), [*map(len, path[::-1])]),
    )
    assert UnigramCounter(scores, byte_fallback=True).count(word) == len(best_path)


def test_tie_break_prefers_longest_last_piece_over_fewest_tokens():
    scores = {"a": -1, "b": -1, "c": -9, "d": -1, "abc": -2, "cd": -1}
    assert UnigramCounter(scores, byte_fallback=True).count("abcd") == len(
        ["a", "b", "cd"]
    )


def test_unknown_characters_count_as_one_token_per_byte_or_per_run():
    assert (
        UnigramCounter({"a": -1}, byte_fallback=True).count("aé漢a?")
        == 1 + 2 + 3 + 1 + 1
    )
    assert UnigramCounter({"a": -1}, byte_fallback=False).count("aé漢a?") == 4


def test_counts_match_sentencepiece_unigram_encoder(spark, unigram_model, library):
    rng = random.Random(2)
    texts = [generate_prose(rng) for _ in range(40)]
    texts += [
        "".join(rng.choices("the  ing\n\t▁.1é漢𝔘🙂", k=60)) for _ in range(60)
    ] + ["<s> <0x41> <unk>"]
    for row in count_tokens(
        create_documents_df(spark, build_rows_with_edge_cases(texts)), unigram_model
    ).collect():
        assert row.n_tokens == len(library.encode(row.text or "")), row.text


def test_token_counts_query_matches_sentencepiece(spark, sample_dir, library):
    expected = {
        doc_id: len(library.encode(text))
        for doc_id, text in read_document_rows(sample_dir)
    }
    assert dict(queries.token_counts(spark, sample_dir).collect()) == expected
