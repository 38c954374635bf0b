import hashlib
import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from aidmatch.llm import bpe, queries
from aidmatch.llm.corpus import BPE_RANKS_FILE, resolve_tokenizer_path
from aidmatch.llm.pretokenize import (
    LETTER,
    NUMBER,
    SPACE,
    Pretokenizer,
    _build_char_class_table,
)
from aidmatch.llm.texts import TextBuffer
from tests.llm.corpora import (
    create_documents_df,
    generate_prose,
    read_document_rows,
    build_rows_with_edge_cases,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_CHARS = "''strevmld  \n\t\u00a0\x1cA9½.!é漢🙂"
PRETOKENIZER = Pretokenizer()


def build_tiktoken_encoding(
    ranks: dict[bytes, int], pattern: str = PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=24), max_size=5))
def test_pretokenizer_matches_reference_regex(texts):
    sizes = [
        len(piece.encode()) for text in texts for piece in regex.findall(PATTERN, text)
    ]
    starts = PRETOKENIZER.piece_starts(TextBuffer.of(pa.array(texts, pa.string())))
    assert starts.tolist() == [0, *accumulate(sizes)][:-1]


def test_char_classes_match_tiktoken_for_all_code_points():
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    table = _build_char_class_table()
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for char_class, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        matched = bytes(
            build_tiktoken_encoding(byte_ranks, pattern).encode_ordinary(all_chars)
        ).decode()
        assert np.flatnonzero(table == char_class).tolist() == list(map(ord, matched))


@pytest.mark.parametrize("name", [BPE_RANKS_FILE, "byte_bpe_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(1)
    path = resolve_tokenizer_path(name)
    texts = [generate_prose(rng) for _ in range(20)] + [
        "".join(rng.choices(EDGE_CASE_CHARS, k=200)) for _ in range(50)
    ]
    texts += [
        "".join(rng.choices("abthe", k=size)) for size in (47, 48, 49, 300, 60_000)
    ]
    texts += ["<|endoftext|> it's we'll I'M", "=" * 1001, " " * 777 + "x"]
    encoded_df = bpe.encode(
        create_documents_df(spark, build_rows_with_edge_cases(texts)),
        path,
        round_trip=True,
    )
    reference = build_tiktoken_encoding(bpe.read_ranks(path))
    for row in bpe.decode(
        encoded_df.withColumnRenamed("decoded", "at_once"), path
    ).collect():
        text = row.text or ""
        assert row.token_ids == reference.encode_ordinary(text)
        assert row.decoded == row.at_once == text.encode()
        assert (
            row.token_offsets
            == [0, *accumulate(map(len, reference.decode_tokens_bytes(row.token_ids)))][
                :-1
            ]
        )


def test_cache_returns_consistent_ids_across_batches():
    ranks = bpe.read_ranks(resolve_tokenizer_path(BPE_RANKS_FILE))
    cache = bpe.Vocabulary(ranks).new_cache()
    reference = build_tiktoken_encoding(ranks)
    for pieces in ([" zoxeña", " the"], [" guhaje", " zoxeña", " guhaje"], []):
        ids = cache.look_up(
            pa.array([piece.encode() for piece in pieces], pa.large_binary())
        )
        assert ids.to_pylist() == [reference.encode_ordinary(piece) for piece in pieces]


def test_decode_treats_null_as_empty_and_rejects_unknown_ids(spark):
    path = resolve_tokenizer_path(BPE_RANKS_FILE)
    assert (
        bpe.decode(spark.sql("SELECT CAST(NULL AS ARRAY<INT>) AS token_ids"), path)
        .first()
        .decoded
        == b""
    )
    with pytest.raises(PythonException):
        bpe.decode(spark.sql("SELECT array(1, 999999) AS token_ids"), path).collect()


def test_round_trip_query_hashes_all_sample_documents(spark, sample_dir):
    reference = build_tiktoken_encoding(
        bpe.read_ranks(resolve_tokenizer_path(BPE_RANKS_FILE))
    )
    texts = dict(read_document_rows(sample_dir))
    rows = queries.bpe_round_trip(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = reference.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert (
            row.ids_sha256
            == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        )
        assert (
            row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
        )
