import random
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest

from aidmatch.llm import queries
from aidmatch.llm.corpus import read_documents, read_training_labels
from aidmatch.llm.crf import LinearChainCRF
from aidmatch.llm.quality_classifier import fit_quality_model, score_quality
from tests.llm.corpora import (
    create_documents_df,
    generate_prose,
    build_rows_with_edge_cases,
    words,
)


def generate_spam(rng: random.Random) -> str:
    """Generate three lines of synthetic uppercase spam."""
    return "\n".join(
        " ".join(f"{word.upper()}!!" for word in words(rng, 20)) for _ in range(3)
    )


def test_crf_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(3)
    model = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    chains = [rng.normal(size=(length, 3)) for length in (1, 7, 2, 4)]
    expected = []
    for chain in chains:
        label_sequences = np.array(list(product((0, 1), repeat=len(chain))))
        scores = [
            row @ chain @ model.weights
            + sum(model.transitions[pair] for pair in pairwise(row))
            for row in label_sequences
        ]
        expected.extend(np.exp(scores) @ label_sequences / np.exp(scores).sum())
    is_chain_start = np.concatenate([np.arange(len(chain)) == 0 for chain in chains])
    assert model.marginals(np.vstack(chains), is_chain_start) == pytest.approx(expected)


def test_crf_fit_learns_label_transitions():
    rng = np.random.default_rng(4)
    labels = np.cumsum(rng.random(3000) < 0.05) % 2
    features = np.column_stack([labels + rng.normal(size=3000), np.ones(3000)])
    is_chain_start = np.arange(3000) % 50 == 0
    predictions = (
        LinearChainCRF.fit(features, is_chain_start, labels, 0.1).marginals(
            features, is_chain_start
        )
        > 0.5
    )
    assert (predictions == labels).mean() > (
        (features[:, 0] > 0.5) == labels
    ).mean() + 0.1


def test_score_is_fraction_of_high_quality_text(spark):
    rng = random.Random(5)
    texts = [generate_prose(rng) if n % 2 else generate_spam(rng) for n in range(120)]
    texts[::8] = [f"{generate_prose(rng, 1)}\n{text}" for text in texts[::8]]
    labels = [(n, n % 2) for n in range(120)] + [(0, 0), (1, None), (None, 1), (999, 1)]
    model = fit_quality_model(
        create_documents_df(spark, enumerate(texts)),
        spark.createDataFrame(labels, "doc_id long, quality int"),
    )
    prose = generate_prose(rng, 5)
    spam = generate_spam(rng)
    long_text = "\n".join([prose] * 2000 + [spam] * 2000)
    rows = build_rows_with_edge_cases([prose, spam, f"{prose}\n{spam}", long_text])
    scored = {
        row.text: row
        for row in score_quality(create_documents_df(spark, rows), model).collect()
    }
    prose_bytes, spam_bytes = (
        len("".join(text.split()).encode()) for text in (prose, spam)
    )
    assert (scored[prose].predicted, scored[spam].predicted) == (1, 0)
    assert [round(score) for score in scored[f"{prose}\n{spam}"].line_scores] == [
        1
    ] * 5 + [0] * 3
    assert scored[long_text].score == pytest.approx(
        prose_bytes / (prose_bytes + spam_bytes), abs=0.02
    )
    assert scored[None].score == scored[""].score == 0
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scored.values()
    )


def test_classifies_single_line_documents(spark, sample_dir):
    model = fit_quality_model(
        read_documents(spark, sample_dir), read_training_labels(spark, sample_dir)
    )
    docs_df = create_documents_df(
        spark, [(0, "Again, " * 200), (1, generate_prose(random.Random(21), 1))]
    )
    assert dict(
        score_quality(docs_df, model).select("doc_id", "predicted").collect()
    ) == {0: 0, 1: 1}


def test_score_is_neutral_without_training_labels(spark):
    docs_df = create_documents_df(spark, [(1, "Some words.")])
    model = fit_quality_model(
        docs_df, spark.createDataFrame([], "doc_id long, quality int")
    )
    assert score_quality(docs_df, model).first().score == pytest.approx(0.5)


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    rows = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in rows.items()
    )
    assert not any(
        rows[label.doc_id].held_out
        for label in read_training_labels(spark, sample_dir).collect()
    )
    labels = [
        row
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
        if rows[row["doc_id"]].held_out
    ]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    rows[row["doc_id"]].predicted == quality
                    for row in labels
                    if row["quality"] == quality
                ]
            )
            > 0.95
        )
