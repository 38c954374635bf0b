import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aidmatch.llm import bpe
from aidmatch.llm.corpus import BPE_RANKS_FILE, resolve_tokenizer_path
from aidmatch.sources.scratch import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    create_documents_df,
    generate_prose,
    build_rows_with_edge_cases,
    words,
)

RNG = random.Random(20)
CLEAN_TEXTS = [generate_prose(RNG, 8) for _ in range(60)]
# The spam, benchmark item and email address are all synthetic.
SPAM_TEXTS = [" ".join(f"{word}###" for word in words(RNG, 40)) for _ in range(30)]
BENCHMARK_ITEM = " ".join(words(RNG, 20)).capitalize() + "."
INJECTED_TEXTS = [
    CLEAN_TEXTS[0],
    f"{CLEAN_TEXTS[1]} The end.",
    f"{generate_prose(RNG)} {BENCHMARK_ITEM}",
    f"Ask ana@mail.example. {generate_prose(RNG)}",
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    texts = [*CLEAN_TEXTS, *SPAM_TEXTS, *INJECTED_TEXTS, ""]
    tables = {
        "documents": {
            "doc_id": range(len(texts)),
            "text": texts,
            "n_chars": [len(text) for text in texts],
        },
        "labels": {"doc_id": range(90), "quality": [1] * 60 + [0] * 30},
        "benchmark": {"item_id": [1], "text": [BENCHMARK_ITEM]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), path / f"{name}.parquet")
    return str(path)


def test_encodes_only_clean_documents_and_masks_pii(spark, folder):
    rows = bpe.decode(
        corpus_pipeline.run(spark, folder), resolve_tokenizer_path(BPE_RANKS_FILE)
    ).collect()
    expected = dict(enumerate(CLEAN_TEXTS)) | {
        93: INJECTED_TEXTS[3].replace("ana@mail.example", "[EMAIL]")
    }
    assert sorted((row.doc_id, row.decoded.decode()) for row in rows) == sorted(
        expected.items()
    )
    assert all(
        (row.n_chars, row.n_tokens) == (len(expected[row.doc_id]), len(row.token_ids))
        for row in rows
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_preserves_passthrough_columns(
    spark, folder, name, stage
):
    extra_cols = {"n_chars": F.lit(None).cast("long")} | {
        column: F.lit("own") for column in CONFLICTING_COLUMN_NAMES
    }
    docs = create_documents_df(
        spark, build_rows_with_edge_cases([*CLEAN_TEXTS[:4], *INJECTED_TEXTS])
    ).withColumns(extra_cols)
    result_df = materialize(stage(spark, docs, folder), name)
    assert name == "byte_bpe" or result_df.dtypes == docs.dtypes
    assert {
        row[column]
        for row in result_df.collect()
        for column in CONFLICTING_COLUMN_NAMES
    } == {"own"}
    assert materialize(stage(spark, docs.limit(0), folder), name).isEmpty()
