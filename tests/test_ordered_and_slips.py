import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from aidmatch.operators import ordered, slips
from tests import by_hand
from tests.build import time_at
from tests.compare import assert_rows_equal


def is_one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer))
    )


@pytest.mark.parametrize("lengths", [[5], [1, 2, 3, 4, 5, 8]])
def test_finds_all_pairs_at_edit_distance_one(spark, lengths):
    rng = random.Random(2)
    groups = [0] * 400 + list(range(1, 200)) * 3
    texts = {
        (group, "".join(rng.choices("aañ🌊", k=rng.choice(lengths))))
        for group in groups
    }
    texts |= {(-1, "x" * 3000 + suffix) for suffix in "ab"} | {
        (-2, prefix + "x" * 1000) for prefix in "abc"
    }
    rows = [(n, *entry) for n, entry in enumerate(sorted(texts))]
    df = spark.createDataFrame(rows, "id BIGINT, kind INT, text STRING")
    expected = [
        (a[0], b[0], a[1])
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and is_one_edit_apart(a[2], b[2])
    ]
    assert_rows_equal(
        slips.find_one_edit_pairs(
            df, ["kind"], "text", equal_lengths=len(lengths) == 1
        ),
        expected,
    )


def test_finds_edits_at_any_position_in_long_strings(spark):
    base_text = "".join(random.Random(3).choices("abcdefgh", k=1024))
    edit_positions = (0, 1, 255, 256, 257, 511, 512, 513, 1023, 1024)
    variants = {
        base_text[:n] + replacement + base_text[n + delete_count :]
        for n in edit_positions
        for replacement, delete_count in (("x", 0), ("x", 1), ("", 1))
    }
    rows = [(n, 0, text) for n, text in enumerate(sorted(variants))]
    df = spark.createDataFrame(rows, "id BIGINT, kind INT, text STRING")
    expected = [
        (a[0], b[0], 0)
        for a, b in combinations(rows, 2)
        if is_one_edit_apart(a[2], b[2])
    ]
    assert_rows_equal(slips.find_one_edit_pairs(df, ["kind"], "text"), expected)


def test_cumulative_sums_include_events_at_probe_timestamp(spark):
    rng = random.Random(4)

    def sample_key_and_timestamp() -> tuple:
        return rng.choice(["hot", "hot", "other", None]), time_at(
            rng.randrange(9), rng.choice([0, 1, 59.999999])
        )

    events = [(*sample_key_and_timestamp(), rng.randint(-3, 9)) for _ in range(300)]
    probes = [sample_key_and_timestamp() for _ in range(100)] + [
        ("unknown", time_at(5)),
        ("hot", time_at(-1)),
        ("hot", time_at(99)),
    ]
    totals_df = ordered.cumulative_sums_as_of(
        spark.createDataFrame(probes, "key STRING, at TIMESTAMP"),
        spark.createDataFrame(events, "key STRING, at TIMESTAMP, amount INT"),
        ["key"],
        ["amount"],
    )
    expected = [
        (
            key,
            sum(
                amount
                for event_key, event_ts, amount in events
                if event_key == key and event_ts <= probe_ts
            ),
        )
        for key, probe_ts in probes
    ]
    assert_rows_equal(totals_df.drop("at"), expected)


@pytest.mark.parametrize("bucket_width", [1, 7, 1000])
def test_percentiles_are_exact_for_any_bucket_width(spark, bucket_width):
    rng = random.Random(6)
    rows = [
        (size, rng.randint(-60, 60))
        for size in (1, 2, 10, 100, 101, 700)
        for _ in range(size)
    ]
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}
    df = spark.createDataFrame(rows, "key INT, number INT")
    expected = [
        (
            key,
            len(group),
            *(
                sorted(group)[math.ceil(len(group) * p / 100) - 1][1]
                for p in percentiles.values()
            ),
        )
        for key, group in by_hand.group_by(rows, lambda row: row[0]).items()
    ]
    assert_rows_equal(
        ordered.exact_percentiles(
            df, ["key"], F.col("number"), percentiles, bucket_width
        ),
        expected,
    )
