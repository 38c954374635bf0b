import random
import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from aidmatch.llm import queries, statements
from aidmatch.llm.quality_rules import (
    TOO_SHORT,
    QualityRule,
    apply_rules,
    greedy_rule_order,
    order_rules,
)
from tests.llm.corpora import (
    assert_matches_sql,
    create_documents_df,
    generate_prose,
    build_rows_with_edge_cases,
    words,
)

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_reference_metrics(text: str) -> tuple[int, ...]:
    tokens = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(15)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n", "#\r", "é\x0b"], k=size))
        for size in range(80)
    ]
    for row in apply_rules(
        create_documents_df(
            spark, build_rows_with_edge_cases([*texts, generate_prose(rng, 4000) * 2])
        ),
        report=BASE_METRICS,
    ).collect():
        assert tuple(row[name] for name in BASE_METRICS) == compute_reference_metrics(
            row.text or ""
        )


def test_each_rule_rejects_its_low_quality_example(spark):
    rng = random.Random(16)
    sample_words = words(rng, 40)
    # One synthetic low-quality text per rule, keyed by the rule that should reject it.
    texts = {
        None: generate_prose(rng),
        "too_short": " ".join(sample_words[:9]),
        "repetitive": " ".join(sample_words + sample_words[:6]),
        "symbols": " | ".join(sample_words),
        "shouting": " ".join(sample_words).upper(),
        "digits": " ".join(str(7919 * number) for number in range(40)),
        "word_length": " ".join(word * 9 for word in sample_words),
        "duplicate_lines": " ".join(words(rng, 400)) + "\nmenu" * 20,
        "teasers": "...\n".join(sample_words),
    }
    results = (
        apply_rules(create_documents_df(spark, enumerate(texts.values())))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.rejected_by, row.kept) for row in results] == [
        (name, name is None) for name in texts
    ]


def test_rules_short_circuit_after_first_rejection(spark):
    raising_rule = QualityRule(
        "trap",
        lambda metrics: F.when(
            metrics("n_words") < 10, F.raise_error("reached").cast("boolean")
        ),
    )
    result_df = apply_rules(
        create_documents_df(spark, [(1, "short"), (2, "word " * 10)]),
        [TOO_SHORT, raising_rule],
    )
    assert dict(result_df.select("doc_id", "kept").collect()) == {1: False, 2: True}


def test_greedy_order_counts_only_incremental_rejections():
    rejected_ids = [{1, 2, 3}, {1, 2, 3, 4}, {5}, set(), set(), {6, 7, 8, 9, 10, 11}]
    assert greedy_rule_order(rejected_ids, [1, 1, 1, 3, 2, 12]) == [1, 2, 5, 0, 4, 3]


def test_orders_cheap_rule_before_expensive_and_noop_rules(spark):
    def expensive_predicate(metrics):
        return (
            F.aggregate(
                F.sequence(F.lit(1), F.lit(20_000)),
                metrics.text,
                lambda acc, _: F.sha2(acc, 256),
            )
            != ""
        )

    rules = [
        QualityRule("costly", expensive_predicate),
        QualityRule("idle", lambda metrics: metrics("n_words") < 0),
        TOO_SHORT,
    ]
    ordered = order_rules(
        create_documents_df(spark, enumerate(["a few words"] * 200)),
        rules,
        sample_size=60,
    )
    assert [rule.name for rule in ordered] == ["too_short", "idle", "costly"]


def test_rule_verdicts_query_matches_sql_and_labels(spark, sample_dir):
    verdicts_df = queries.rule_verdicts(spark, sample_dir)
    assert_matches_sql(verdicts_df, sample_dir, statements.RULE_VERDICTS)
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    labeled_rows = [
        row
        for row in verdicts_df.filter("NOT base_failed").collect()
        if row.doc_id in labels
    ]
    assert sum(row.kept == labels[row.doc_id] for row in labeled_rows) >= 0.98 * len(
        labeled_rows
    )
