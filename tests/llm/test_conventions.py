"""Contract tests for all operators: empty inputs, column name collisions and physical plans."""

import pickle
import random
import subprocess
import sys

import pytest
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidmatch.llm import bpe
from aidmatch.llm.corpus import (
    BPE_RANKS_FILE,
    SENTENCEPIECE_MODEL_FILE,
    resolve_tokenizer_path,
)
from aidmatch.llm.decontamination import find_overlaps
from aidmatch.llm.jaccard_join import jaccard_groups
from aidmatch.llm.licenses import scan_licenses
from aidmatch.llm.quality_classifier import fit_quality_model, score_quality
from aidmatch.llm.quality_rules import apply_rules, order_rules
from aidmatch.llm.sanitization import sanitize
from aidmatch.llm.substring_dedup import remove_repeated_words
from aidmatch.llm.suffix_dedup import remove_repeated_bytes
from aidmatch.llm.token_counts import count_tokens
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    create_documents_df,
    generate_prose,
    build_rows_with_edge_cases,
)


def classify(docs: DataFrame) -> DataFrame:
    return score_quality(
        docs,
        fit_quality_model(
            docs, docs.selectExpr("doc_id", "int(doc_id % 2) AS quality")
        ),
    )


# Operator name -> (function, output columns it adds).
OPERATORS = {
    "classifier": (classify, ["score", "predicted", "line_scores"]),
    "licenses": (scan_licenses, ["notices"]),
    "sanitization": (sanitize, ["spans", "sanitized_text"]),
    "rules": (
        lambda docs: apply_rules(docs, order_rules(docs), ["n_words"]),
        ["n_words", "rejected_by", "kept"],
    ),
    "bpe": (
        lambda docs: bpe.encode(docs, resolve_tokenizer_path(BPE_RANKS_FILE)),
        ["token_ids", "token_offsets"],
    ),
    "counts": (
        lambda docs: count_tokens(
            docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
        ),
        ["n_tokens"],
    ),
    "words": (remove_repeated_words, ["removed", "n_words", "n_removed", "kept_text"]),
    "bytes": (remove_repeated_bytes, ["removed", "kept_bytes"]),
    "overlaps": (
        lambda docs: find_overlaps(docs, docs.selectExpr("1 item_id", "text")),
        ["overlaps", "contaminated"],
    ),
}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def rows():
    rng = random.Random(19)
    return build_rows_with_edge_cases(
        [generate_prose(rng) + " made.up@mail.example" for _ in range(4)]
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_passthrough_columns_and_overwrites_output_columns(spark, rows, name):
    operator, output_cols = OPERATORS[name]
    passthrough_cols = [
        column for column in CONFLICTING_COLUMN_NAMES if column not in output_cols
    ]
    docs = create_documents_df(spark, rows).withColumns(
        {
            column: F.lit("own")
            for column in [*passthrough_cols, *map(str.upper, output_cols)]
        }
    )
    result_df = operator(docs)
    assert result_df.columns == ["doc_id", "text", *passthrough_cols, *output_cols]
    actual = result_df.collect()
    assert sorted(((row.doc_id, row.text) for row in actual), key=repr) == sorted(
        rows, key=repr
    )
    assert all(row[column] == "own" for row in actual for column in passthrough_cols)


@pytest.mark.parametrize("texts", [[], [None, None]])
@pytest.mark.parametrize("name", OPERATORS)
def test_handles_empty_input_and_all_null_text(spark, name, texts):
    operator, output_cols = OPERATORS[name]
    result_df = operator(create_documents_df(spark, enumerate(texts)))
    assert (result_df.columns[2:], len(result_df.collect())) == (
        output_cols,
        len(texts),
    )


@pytest.mark.parametrize("texts", [[], [None, None]])
def test_jaccard_join_handles_empty_or_null_input_with_conflicting_columns(
    spark, texts
):
    docs = create_documents_df(spark, enumerate(texts)).withColumns(
        {column: F.lit("own") for column in CONFLICTING_COLUMN_NAMES}
    )
    assert sorted(map(tuple, jaccard_groups(docs).collect())) == [
        (n, 0, n, 0) for n in range(len(texts))
    ]


@pytest.mark.parametrize(
    "name", ["classifier", "licenses", "rules", "bpe", "counts", "overlaps"]
)
def test_narrow_operators_run_in_single_pass_without_shuffle(spark, name):
    operator, output_cols = OPERATORS[name]
    docs = spark.range(5).selectExpr("id AS doc_id", "string(id) AS text")
    plan = get_executed_plan(operator(docs).where(F.isnotnull(output_cols[0])))
    assert "Exchange" not in plan and plan.count("EvalPython") == (name != "rules")


def test_tasks_deserialize_without_library_installed(
    spark, rows, monkeypatch, tmp_path
):
    serialized_tasks = []
    original_dumps = CloudPickleSerializer.dumps

    def spy_dumps(serializer, task):
        serialized_tasks.append(original_dumps(serializer, task))
        return serialized_tasks[-1]

    monkeypatch.setattr(CloudPickleSerializer, "dumps", spy_dumps)
    for operator in (jaccard_groups, *(operator for operator, _ in OPERATORS.values())):
        operator(create_documents_df(spark, rows))
    unpickle_script = (
        "import pickle, sys, pyspark.core.broadcast as broadcast; broadcast._from_id = int; "
        "sys.modules['aidmatch'] = None; [pickle.loads(task) for task in pickle.load(sys.stdin.buffer)]"
    )
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=pickle.dumps(serialized_tasks),
        cwd=tmp_path,
        check=True,
    )


def test_sanitize_uses_no_python_udfs(spark):
    plan = get_executed_plan(sanitize(spark.range(5).selectExpr("string(id) AS text")))
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
