import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aidmatch.llm import circles, jaccard_join, queries, statements
from aidmatch.llm.families import links_between
from aidmatch.llm.jaccard_join import drop_near_duplicates, jaccard_groups
from aidmatch.llm.set_relations import NO_CLUSTER, SetFamily, probe_posting_lists
from tests import by_hand
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    Row,
    assert_matches_sql,
    apply_random_edits,
    create_documents_df,
    build_rows_with_edge_cases,
    words,
)

SET_FAMILIES = st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=5)
# (token, set size, maximum matching set size, cluster)
ENTRIES = st.tuples(
    st.integers(0, 2),
    st.integers(1, 6),
    st.integers(1, 8),
    st.sampled_from([NO_CLUSTER, -1, 1]),
)


def compute_reference_groups(rows: list[Row], percent: int, width: int) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(tokens[start : start + width])
                for start in range(max(len(tokens) - width + 1, bool(tokens)))
            }
        )
    links = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if shingle_sets[i]
        and 100 * len(shingle_sets[i] & shingle_sets[j])
        >= percent * len(shingle_sets[i] | shingle_sets[j])
    ]
    return [
        (
            rows[row_index][0],
            len(shingle_sets[row_index]),
            min(
                (
                    rows[member][0]
                    for member in component
                    if rows[member][0] is not None
                ),
                default=None,
            ),
            sum(row_index in link for link in links),
        )
        for component in by_hand.connected_components(range(len(rows)), links)
        for row_index in component
    ]


def build_near_duplicate_rows() -> list[Row]:
    """Build a near-duplicate cluster, a chain of overlapping texts, header-dominated texts, and threshold boundary cases."""
    rng = random.Random(10)
    cluster_words, chain_words, header = (words(rng, count) for count in (150, 200, 40))
    boundary_words = [f"w{number}" for number in range(14)]
    texts = [
        apply_random_edits(rng, cluster_words, rng.randint(0, 5)) for _ in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 5)]
    texts += [" ".join(header + words(rng, rng.randint(0, 9))) for _ in range(40)]
    texts += [" ".join(boundary_words[:size]) for size in (11, 12, 14)] + [
        "Two WORDS",
        "two\twords",
        "ÉMOJI",
        "Émoji",
        "émoji",
    ]
    rng.shuffle(texts)
    return build_rows_with_edge_cases(texts) + [
        (None, "no name at all"),
        (900, ""),
        (900, ""),
    ]


@settings(max_examples=200, deadline=None)
@given(SET_FAMILIES, SET_FAMILIES)
def test_pivot_based_overlaps_match_intersection_sizes(left_sets, right_sets):
    def build_family(sets: list[set[int]]) -> SetFamily:
        return SetFamily.of(
            np.concatenate([sorted(tokens) for tokens in sets]),
            np.array([*map(len, sets)]),
        )

    assert build_family(left_sets).overlaps(build_family(right_sets)).tolist() == [
        [len(a & b) for b in right_sets] for a in left_sets
    ]


@settings(max_examples=200, deadline=None)
@given(st.lists(ENTRIES, min_size=1, max_size=25))
def test_posting_list_probe_returns_exactly_the_pairs_passing_position_filter(entries):
    actual = [
        sorted(pair)
        for batch in probe_posting_lists(*np.array(entries).T)
        for pair in np.column_stack(batch).tolist()
    ]
    assert sorted(actual) == [
        [i, j]
        for (i, a), (j, b) in combinations(enumerate(entries), 2)
        if a[0] == b[0]
        and a[1] <= b[2]
        and b[1] <= a[2]
        and (a[3] == NO_CLUSTER or a[3] != b[3])
    ]


@pytest.mark.parametrize(
    ("percent", "width", "family_size"), [(80, 5, 512), (80, 5, 3), (50, 2, 16)]
)
def test_groups_match_all_pairs_reference(spark, percent, width, family_size):
    rows = build_near_duplicate_rows()
    assert_rows_equal(
        jaccard_groups(create_documents_df(spark, rows), percent, width, family_size),
        compute_reference_groups(rows, percent, width),
    )


def build_two_cluster_rows() -> list[Row]:
    """Build two dense clusters with mutual similarity just below the threshold, plus increasingly distant variants."""
    rng = random.Random(12)
    shared_prefix = words(rng, 240)
    centres = [shared_prefix + words(rng, 45) for _ in range(2)]
    edit_counts = [1] * 150 + [*range(2, 14)] * 3
    return list(
        enumerate(
            apply_random_edits(rng, centre, count)
            for centre in centres
            for count in edit_counts
        )
    )


def test_clustering_preserves_links_and_groups(spark):
    rows = build_two_cluster_rows()
    expected = compute_reference_groups(rows, 80, 5)
    assert_rows_equal(
        jaccard_groups(create_documents_df(spark, rows), family_size=8), expected
    )
    representative_ids = {(component_id,) for _, _, component_id, _ in expected}
    assert_rows_equal(
        drop_near_duplicates(create_documents_df(spark, rows), family_size=8).select(
            "doc_id"
        ),
        list(representative_ids),
    )


@pytest.mark.parametrize("operator", [jaccard_groups, drop_near_duplicates])
def test_dense_cluster_needs_few_comparisons_per_family(spark, monkeypatch, operator):
    pair_counts = []

    def count_and_compare(families, pairs, percent):
        pair_counts.append(pairs.count())
        return links_between(families, pairs, percent)

    for module in (circles, jaccard_join):
        monkeypatch.setattr(module, "links_between", count_and_compare)
    page = " ".join(words(random.Random(13), 100))
    copies = 4000
    family_size = 16
    result_df = operator(
        create_documents_df(spark, [(n, f"{page} visitor {n}") for n in range(copies)]),
        family_size=family_size,
    )
    if operator is jaccard_groups:
        assert_rows_equal(
            result_df.groupBy("component_id", "n_links").count(),
            [(0, copies - 1, copies)],
        )
    else:
        assert_rows_equal(result_df.select("doc_id"), [(0,)])
    assert sum(pair_counts) <= copies // family_size


def test_deduplication_keeps_one_document_per_group(spark):
    long_doc_words = words(random.Random(11), 30_000)
    text = " ".join(long_doc_words)
    near_duplicate = " ".join(long_doc_words[5:])
    expected = [
        (2, near_duplicate),
        (2, "another text"),
        (5, None),
        (6, ""),
        (None, "no name"),
    ]
    rows = [*expected, (3, text), (4, text), (None, text), (2, near_duplicate)]
    assert_rows_equal(drop_near_duplicates(create_documents_df(spark, rows)), expected)


def test_near_duplicate_groups_query_matches_sql(spark, sample_dir):
    groups_df = queries.near_duplicate_groups(spark, sample_dir)
    assert_matches_sql(groups_df, sample_dir, statements.NEAR_DUPLICATE_GROUPS)
