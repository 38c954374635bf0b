import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aidmatch.operators import matching, messages, outcomes
from aidmatch.operators.matching import RetryPolicy
from aidmatch.plans.matching import assign_one_to_one
from aidmatch.reports import alternatives, service
from aidmatch.schemas import OFFER, REQUEST, SIDES
from aidmatch.sources.scratch import materialize
from tests import by_hand
from tests.build import (
    time_at,
    make_deliveries_df,
    make_delivery,
    to_naive_utc,
    read_deliveries,
)
from tests.compare import assert_rows_equal, collect_rows

# "R0/6" is a request published in minute 0 with six prior attempts. Each scenario maps to its expected
# pair count per minute and its expirations as (minute, final attempt count).
SCENARIOS = {
    "R0 O0": ({0: 1}, []),
    "R0 R0 O0 O0 O0": ({0: 6}, []),
    "R0": ({}, [(6, 7)]),
    "O0": ({}, [(6, 7)]),
    "R0 O6": ({6: 1}, []),
    "R0 O7": ({}, [(6, 7), (13, 7)]),
    "R0 O1 R2": ({1: 1}, [(8, 7)]),
    "R0 O1 R2 O3": ({1: 1, 3: 1}, []),
    "R0 O1 O2 R3": ({1: 1, 3: 1}, []),
    "R0 R2 O2": ({2: 2}, []),
    "R0 R5 O8": ({8: 1}, [(6, 7)]),
    "R0/6 O1": ({}, [(0, 7), (7, 7)]),
    "R0/9": ({}, [(0, 10)]),
    "R0/9 O0": ({0: 1}, []),
    "R0 R1/6 O5": ({5: 1}, [(1, 7)]),
    "R0/-10 O16": ({16: 1}, []),
    "R0/-10 O1 R2/6 O9": ({1: 1}, [(2, 7), (15, 7)]),
}


def settled(spark, deliveries, policy=matching.DEFAULT_RETRY_POLICY):
    return materialize(
        matching.fates(
            messages.parse_deliveries(make_deliveries_df(spark, deliveries)), policy
        ),
        "test",
    )


def generate_random_deliveries(
    keys: int, most_per_key: int, minutes: int
) -> list[dict]:
    rng, rows = random.Random(keys), []
    for city in range(keys):
        attempt_counts = rng.choice([[0], [0, 0, 0, 5, 6], range(-6, 10)])
        for _ in range(rng.randint(1, most_per_key)):
            publish_ts = time_at(rng.randrange(minutes), rng.choice([0, 20, 59.999999]))
            fields = {"city": str(city), "processed": rng.choice(attempt_counts)}
            rows.append(
                make_delivery(rng.choice(SIDES), len(rows), publish_ts, **fields)
            )
    return rows


@pytest.fixture(scope="module")
def stories(spark):
    rows = [
        make_delivery(
            REQUEST if side == "R" else OFFER,
            1,
            time_at(int(minute)),
            city=scenario,
            processed=int(attempts or 0),
        )
        for scenario in SCENARIOS
        for side, minute, attempts in re.findall(r"([RO])(\d+)/?(-?\d+)?", scenario)
    ]
    outcomes_df = settled(spark, rows).withColumn(
        "settled", F.col("settled") - int(time_at().timestamp() // 60)
    )
    expired_df = outcomes.unmatched_rows(
        outcomes_df.withColumn("name", F.col("settled"))
    )
    return outcomes.build_matched_pairs(outcomes_df).collect(), expired_df.collect()


@pytest.mark.parametrize("story", SCENARIOS)
def test_scenario_produces_expected_pairs_and_expirations(stories, story):
    pairs, expired = ([row for row in rows if row.city == story] for rows in stories)
    assert (
        Counter(row.settled for row in pairs),
        sorted((row.name, row.processed) for row in expired),
    ) == SCENARIOS[story]


@pytest.mark.parametrize("max_attempts", [1, 2, 7, 15])
def test_outcomes_match_minute_by_minute_simulation(spark, max_attempts):
    rows = generate_random_deliveries(keys=600, most_per_key=25, minutes=45)
    expected = [
        (
            r["type"],
            r["message_id"],
            *by_hand.key_of(r),
            r["fate"],
            r["minute"],
            r["attempts"],
            len(r["partners"]),
        )
        for r in by_hand.compute_outcomes(by_hand.parse_records(rows), max_attempts)
    ]
    records_df = messages.parse_deliveries(make_deliveries_df(spark, rows))
    assert_rows_equal(
        service.record_fates(records_df, RetryPolicy(max_attempts=max_attempts)),
        expected,
    )


@pytest.mark.parametrize("tile_side", [1, 4, 512])
def test_tiling_emits_each_pair_once(spark, tile_side):
    rows = generate_random_deliveries(keys=4, most_per_key=150, minutes=3)
    rows += rows[:20]
    expected = [
        (record["message_id"], partner["message_id"])
        for record in by_hand.compute_outcomes(by_hand.parse_records(rows))
        for partner in record["partners"]
        if record["type"] == REQUEST
    ]
    id_columns = ([F.col("message_id").alias(name)] for name in ("request", "offer"))
    assert_rows_equal(
        outcomes.build_pairs(settled(spark, rows), *id_columns, tile_side).select(
            "request", "offer"
        ),
        expected,
    )


def test_matches_only_on_exact_join_key(spark):
    rows = [
        make_delivery(
            REQUEST,
            1,
            time_at(),
            category="one",
            timestamp="1999-01-01T00:00:00Z",
            type=OFFER,
        ),
        make_delivery(OFFER, 2, time_at(), category="another"),
        make_delivery(OFFER, 3, time_at(), city="Ribera"),
        make_delivery(OFFER, 4, time_at(), city="ribera "),
    ]
    assert_rows_equal(
        settled(spark, rows).select("message_id", "matched"),
        [(1, True), (2, True), (3, False), (4, False)],
    )


def test_null_keys_match_but_pairs_are_rejected(spark):
    rows = [make_delivery(side, 1, time_at(), city=None) for side in SIDES] + [
        make_delivery(OFFER, 2, time_at(), necessity=None)
    ]
    outcomes_df = settled(spark, rows)
    assert outcomes.matched_rows(outcomes_df).isEmpty()
    assert_rows_equal(
        outcomes.null_key_pairs(outcomes_df),
        [(None, "palas", "morning", "", "", "", "", None, None)],
    )
    assert_rows_equal(
        outcomes.unmatched_rows(outcomes_df),
        [(OFFER, "", "", "", "", "", None, "ribera", "morning", 7, None, None)],
    )


def test_long_wait_emits_one_retry_per_minute(spark):
    retries_df = outcomes.retries(
        settled(spark, [make_delivery(REQUEST, 1, time_at(), processed=-2500)])
    )
    assert_rows_equal(
        retries_df.select("retry_ts", "processed"),
        [(to_naive_utc(time_at(n)), n - 2500) for n in range(1, 2507)],
    )


def test_record_is_serialized_once_for_all_retries(spark):
    edge_case_delivery = make_delivery(
        OFFER, 2, time_at(), name='}"processed":0}', city=None, processed=4
    )
    outcomes_df = settled(
        spark,
        [
            make_delivery(
                REQUEST, 1, time_at(), latitude=39.5, longitude=10**400, processed=4
            ),
            edge_case_delivery,
        ],
    )
    outcomes_df = materialize(outcomes_df, "fates")
    retries_df = outcomes.retries(outcomes_df)
    expected_df = outcomes_df.withColumn("processed", F.explode(F.lit([5, 6])))
    assert sorted(retries_df.select("value").collect()) == sorted(
        expected_df.select(messages.encode_record()).collect()
    )
    plan = retries_df._jdf.queryExecution().optimizedPlan().toString().lower()
    per_retry_plan, _, per_record_plan = plan.rpartition("explode(")
    assert "json" in per_record_plan and "json" not in per_retry_plan


def test_distinct_composite_keys_with_same_concatenation_do_not_match(spark):
    keys = [
        ("a,b", "c"),
        ("a", "b,c"),
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        (None, None),
        ("", ""),
    ]
    rows = [
        make_delivery(
            side, message_id, time_at(10 * message_id), city=city, necessity=necessity
        )
        for message_id, key_pair in enumerate(
            (left_key, right_key) for left_key in keys for right_key in keys
        )
        for side, (city, necessity) in zip(SIDES, key_pair, strict=True)
    ]
    matched_df = settled(spark, rows).filter("matched").select("message_id")
    assert_rows_equal(
        matched_df, [(n * (len(keys) + 1),) for n in range(len(keys))] * 2
    )


def test_extreme_counters_do_not_overflow(spark):
    rows = [
        make_delivery(REQUEST, 1, time_at(), processed=-(2**63)),
        make_delivery(OFFER, 2, time_at(1_000_000)),
        make_delivery(REQUEST, 3, time_at(), processed=2**63 - 1),
        make_delivery(REQUEST, 4, time_at(), processed=-(10**30), city="nowhere"),
    ]
    log_rows = collect_rows(
        outcomes.outcome_log(settled(spark, rows)).select(
            "request_message_id", "outcome", "window_start"
        )
    )
    assert sorted(
        (message_id, outcome, start.year) for message_id, outcome, start in log_rows
    ) == [
        (1, "matched", 2027),
        (3, "expired", 2025),
        (4, "expired", 9999),
    ]


def test_policy_sweep_counts_duplicates_and_null_keys_once_per_distinct_policy(spark):
    rows = [
        make_delivery(REQUEST, 1, time_at(), city=None),
        make_delivery(OFFER, 1, time_at(0, 45), city=None),
    ] * 2
    rows += [
        make_delivery(REQUEST, 2, time_at(), processed=-(2**63)),
        make_delivery(OFFER, 3, time_at(1_000_000)),
    ]
    rows += [
        make_delivery(OFFER, 4, time_at(), city=""),
        make_delivery(REQUEST, 5, time_at(), None),
    ]
    counts_without_overlap = (1, 1, 1, 2, 3)
    counts_with_overlap = (5, 3, 3, 0, 1)
    expected = {
        (20, 2): counts_without_overlap,
        (20, 3): counts_with_overlap,
        (45, 1): counts_without_overlap,
        (90, 1): counts_with_overlap,
    }
    policies = [RetryPolicy(*policy_args) for policy_args in expected] * 2
    sweep_df = service.policy_sweep(
        messages.parse_deliveries(make_deliveries_df(spark, rows), ()), policies
    )
    assert_rows_equal(
        sweep_df, [(*policy_args, *counts) for policy_args, counts in expected.items()]
    )


def test_policy_sweep_distinguishes_null_empty_and_similar_keys(spark):
    keys = [
        ("a,b", "c"),
        ("a", "b,c"),
        (None, "a"),
        ("a", None),
        ("", "a"),
        (None, None),
    ]
    rows = [
        make_delivery(side, 1, time_at(), city=city, necessity=necessity)
        for city, necessity in keys
        for side in SIDES
    ] * 2
    sweep_df = service.policy_sweep(
        messages.parse_deliveries(make_deliveries_df(spark, rows), ()),
        [matching.DEFAULT_RETRY_POLICY],
    )
    assert_rows_equal(sweep_df, [(60, 7, 24, 12, 12, 0, 0)])


def test_retry_policy_rejects_zero_window_or_attempts():
    for settings in ({"window_seconds": 0}, {"max_attempts": 0}):
        with pytest.raises(ValueError):
            RetryPolicy(**settings)


def test_one_to_one_assignment_is_fifo(spark, data_dir):
    assert_rows_equal(
        assign_one_to_one(spark, data_dir),
        by_hand.compute_assignments(by_hand.parse_records(read_deliveries(data_dir))),
    )


def test_splitting_hot_key_into_chunks_preserves_assignments(spark):
    rows = generate_random_deliveries(keys=12, most_per_key=400, minutes=60)
    assignments_df = alternatives.match_one_to_one(
        make_deliveries_df(spark, rows), runs_per_stretch=50
    )
    assert_rows_equal(
        assignments_df, by_hand.compute_assignments(by_hand.parse_records(rows))
    )
