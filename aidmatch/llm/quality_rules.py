"""Heuristic quality filters applied as a short-circuit cascade, using built-in Spark functions and no shuffle.

The rules compile to a single ``CASE WHEN``, so evaluation stops at the first rule that rejects a document. Each
rule's cost and selectivity are measured on a sample, and the rules are ordered by rejections per unit cost.
The order affects the runtime and which rule is reported, but never whether a document is kept.
"""

from collections.abc import Callable, Mapping, Sequence
from time import perf_counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidmatch.llm.expressions import let, split_words
from aidmatch.llm.texts import text_or_empty, with_struct_fields
from aidmatch.sources.scratch import materialize

_REPEAT_WINDOW_WORDS = 5


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))


def _filter_duplicate_entries(
    entries: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. Sorting the entries must make equal keys adjacent."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def filter_by_adjacent_keys(keys: Column) -> Column:
            return F.filter(
                sorted_entries,
                lambda _, i: (keys[i] == F.get(keys, i - 1))
                | (keys[i] == F.get(keys, i + 1)),
            )

        return let(F.transform(sorted_entries, key_fn), filter_by_adjacent_keys)

    return let(F.sort_array(entries), keep_duplicates)


def _count_repeated_window_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Candidates are found by hash, then verified by comparing words.

    Each n-gram's start index is packed into the same long or string as the n-gram, since structs are slow to sort.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_WINDOW_WORDS)]

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(_REPEAT_WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    starts = F.sequence(F.lit(0), F.size(words) - _REPEAT_WINDOW_WORDS)
    packed_hashes = F.transform(
        starts, lambda start: F.shiftleft(F.xxhash64(*ngram_at(start)), 32) + start
    )
    candidate_starts = F.transform(
        _filter_duplicate_entries(packed_hashes, lambda x: F.shiftright(x, 32)),
        lambda x: x.bitwiseAND(2**31 - 1),
    )
    candidate_ngrams = F.transform(
        candidate_starts, lambda start: F.concat_ws(" ", *ngram_at(start), start)
    )
    duplicate_ngrams = _filter_duplicate_entries(
        candidate_ngrams,
        lambda entry: F.substring_index(entry, " ", _REPEAT_WINDOW_WORDS),
    )
    duplicate_starts = F.sort_array(
        F.transform(
            duplicate_ngrams,
            lambda entry: F.substring_index(entry, " ", -1).cast("int"),
        )
    )
    return F.when(F.size(words) <= _REPEAT_WINDOW_WORDS, 0).otherwise(
        let(duplicate_starts, count_covered_words)
    )


# Metrics available to rules, each computed from a document's text and words.
METRICS: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words),
    "word_chars": lambda text, words: F.length(F.array_join(words, "")),
    "n_symbols": lambda text, words: F.regexp_count(text, F.lit("[#*$%&|<>]")),
    "n_lines": lambda text, words: F.size(_non_blank_lines(text)),
    "n_dup_lines": lambda text, words: let(
        _non_blank_lines(text),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    ),
    "n_cut_lines": lambda text, words: F.size(
        F.filter(_non_blank_lines(text), lambda x: x.endswith("...") | x.endswith("…"))
    ),
    "n_repeat_words": lambda text, words: _count_repeated_window_words(words),
    "n_capital_runs": lambda text, words: F.regexp_count(text, F.lit(r"\p{Lu}\p{Lu}+")),
    "n_digits": lambda text, words: F.regexp_count(text, F.lit("[0-9]")),
}


class DocumentMetrics(NamedTuple):
    """Looks up a document's ``METRICS`` by name. Metrics not precomputed in ``known`` are computed on demand."""

    text: Column
    words: Column
    known: Mapping[str, Column]

    def __call__(self, name: str) -> Column:
        return (
            self.known[name]
            if name in self.known
            else METRICS[name](self.text, self.words).cast("long")
        )


class QualityRule(NamedTuple):
    name: str
    rejects: Callable[[DocumentMetrics], Column]


TOO_SHORT = QualityRule("too_short", lambda metrics: metrics("n_words") < 10)
REPETITIVE = QualityRule(
    "repetitive",
    lambda metrics: 100 * metrics("n_repeat_words") > 20 * metrics("n_words"),
)
STANDARD_RULES = (
    TOO_SHORT,
    REPETITIVE,
    QualityRule(
        "symbols", lambda metrics: 100 * metrics("n_symbols") > 10 * metrics("n_words")
    ),
    QualityRule(
        "shouting",
        lambda metrics: 100 * metrics("n_capital_runs") > 30 * metrics("n_words"),
    ),
    QualityRule(
        "digits", lambda metrics: 100 * metrics("n_digits") > 50 * metrics("word_chars")
    ),
    QualityRule(
        "word_length",
        lambda metrics: ~F.try_divide(
            metrics("word_chars"), metrics("n_words")
        ).between(2, 15),
    ),
    QualityRule(
        "duplicate_lines",
        lambda metrics: 100 * metrics("n_dup_lines") > 80 * metrics("n_lines"),
    ),
    QualityRule(
        "teasers",
        lambda metrics: 100 * metrics("n_cut_lines") > 50 * metrics("n_lines"),
    ),
)


def _build_metrics_struct(
    report: Sequence[str], extra_fields_fn: Callable[[DocumentMetrics], list[Column]]
) -> Column:
    """Build a struct of the metrics in ``report``, each computed once, plus the fields from ``extra_fields_fn``."""

    def compute_metrics(text: Column, words: Column) -> Column:
        def build_struct(values: Column) -> Column:
            precomputed = {name: values[i] for i, name in enumerate(report)}
            return F.struct(
                *(precomputed[name].alias(name) for name in report),
                *extra_fields_fn(DocumentMetrics(text, words, precomputed))
            )

        return let(
            F.array(*map(DocumentMetrics(text, words, {}), report)), build_struct
        )

    return let(
        text_or_empty(),
        lambda text: let(split_words(text), lambda words: compute_metrics(text, words)),
    )


def greedy_rule_order(
    rejected_by_rule: Sequence[set[int]], costs: Sequence[float]
) -> list[int]:
    """Return rule indices ordered greedily by additional rejections per unit cost, breaking ties by lowest cost."""
    order, already_rejected, remaining = [], set(), list(range(len(costs)))
    while remaining:
        order.append(
            max(
                remaining,
                key=lambda rule_idx: (
                    len(rejected_by_rule[rule_idx] - already_rejected)
                    / costs[rule_idx],
                    -costs[rule_idx],
                ),
            )
        )
        remaining.remove(order[-1])
        already_rejected |= rejected_by_rule[order[-1]]
    return order


def order_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = STANDARD_RULES,
    report: Sequence[str] = (),
    sample_size: int = 500,
) -> list[QualityRule]:
    """Order the rules by rejections per unit cost, profiled on up to ``sample_size`` randomly sampled documents.

    A rule's cost is its runtime on the sample minus that of a baseline pass that only splits words. Metrics in
    ``report`` are computed regardless, so they are materialized with the sample and add nothing to a rule's cost.
    """

    def evaluate_all_rules(metrics: DocumentMetrics) -> list[Column]:
        return [
            F.array(*(rule.rejects(metrics) for rule in rules))
            .cast("array<boolean>")
            .alias("verdicts")
        ]

    texts_df = (
        docs.select("text")
        .sample(min(1.0, sample_size / max(docs.count(), 1)), seed=0)
        .limit(sample_size)
    )
    sample_df = materialize(
        with_struct_fields(texts_df, _build_metrics_struct(report, evaluate_all_rules)),
        "sample",
    )
    rejection_flags = [row.verdicts for row in sample_df.select("verdicts").collect()]

    def time_predicate(predicate: Callable[[DocumentMetrics], Column]) -> float:
        precomputed = {name: F.col(name) for name in report}
        is_rejected = let(
            split_words(text_or_empty()),
            lambda words: predicate(
                DocumentMetrics(text_or_empty(), words, precomputed)
            ),
        )
        query = sample_df.select(is_rejected)
        start_time = perf_counter()
        query.collect()
        return perf_counter() - start_time

    baseline_seconds = min(
        time_predicate(lambda metrics: F.isnull(metrics.words)) for _ in range(2)
    )
    costs = [
        max(time_predicate(rule.rejects) - baseline_seconds, baseline_seconds / 20)
        for rule in rules
    ]
    rejected_by_rule = [
        {doc_idx for doc_idx, flags in enumerate(rejection_flags) if flags[rule_idx]}
        for rule_idx in range(len(rules))
    ]
    return [rules[rule_idx] for rule_idx in greedy_rule_order(rejected_by_rule, costs)]


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = STANDARD_RULES,
    report: Sequence[str] = (),
) -> DataFrame:
    """Add the metrics in ``report``, ``rejected_by`` (the first rule that rejects the document, if any) and ``kept``.

    Null and empty texts have no words, so all their metrics are 0. A rule that evaluates to null does not reject.
    """

    def build_cascade(metrics: DocumentMetrics) -> list[Column]:
        rejected_by = F.when(F.lit(False), "")
        for rule in rules:
            rejected_by = rejected_by.when(rule.rejects(metrics), rule.name)
        return [rejected_by.alias("rejected_by")]

    return (
        with_struct_fields(docs, _build_metrics_struct(report, build_cascade))
        .drop("kept")
        .withColumn("kept", F.isnull("rejected_by"))
    )
