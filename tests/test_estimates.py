"""Test the documented guarantees of sketches and samples against exact counts."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import product
from pathlib import Path

from pyspark.sql import functions as F

from aidmatch.operators import membership
from aidmatch.plans import estimates
from aidmatch.reports.estimates import frequent_phones
from aidmatch.reports.people import follow_up_sample
from aidmatch.schemas import MATCHED
from aidmatch.sources.folder import DataFolder
from aidmatch.sources.scratch import write_and_reload
from tests import by_hand
from tests.build import make_df, read_deliveries, read_rows
from tests.compare import assert_rows_equal, collect_rows


def test_approx_people_counts_are_within_ten_percent(spark, data_dir):
    grains = {
        "city_day": (True, True),
        "city": (True, False),
        "day": (False, True),
        "all": (False, False),
    }
    keyed_phones = [
        (
            (
                r["type"],
                grain,
                r["city"] if by_city else None,
                r["publish_ts"].date() if by_day else None,
            ),
            r["phone"],
        )
        for r in by_hand.parse_records(read_deliveries(data_dir))
        for grain, (by_city, by_day) in grains.items()
        if r["phone"] and r["city"] is not None
    ]
    phones_by_group = by_hand.group_by(keyed_phones, lambda pair: pair[0])
    actual = estimates.approx_people_counts(spark, data_dir).collect()
    assert Counter(row[:5] for row in actual) == Counter(
        (*group, len(phones)) for group, phones in phones_by_group.items()
    )
    for row in actual:
        exact_count = len(set(phones_by_group[row[:4]]))
        assert abs(row.people - exact_count) <= max(2, exact_count / 10)


def test_delay_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    daily_deliveries = by_hand.group_by(
        read_deliveries(data_dir), lambda row: (row["type"], row["publish_ts"].date())
    )
    actual = estimates.approx_delivery_delays(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(daily_deliveries)
    for row in actual:
        delays = sorted(
            (d["received_ts"] - d["publish_ts"]).total_seconds()
            for d in daily_deliveries[row[:2]]
        )
        assert (row.deliveries, row.over_deadline) == (
            len(delays),
            sum(delay > 60 for delay in delays),
        )
        for percentile in (50, 95, 99):
            value = row[f"p{percentile}_seconds"]
            ranks = range(
                bisect_left(delays, value) + 1, bisect_right(delays, value) + 1
            )
            assert any(
                abs(rank - len(delays) * percentile / 100) <= len(delays) / 1000 + 1
                for rank in ranks
            )


def assert_frequent_counts_within_bounds(actual: list, exact_counts: Counter) -> None:
    totals = Counter()
    for (side, _), count in exact_counts.items():
        totals[side] += count
    assert {
        key for key, count in exact_counts.items() if count > totals[key[0]] / 1000
    } <= {row[:2] for row in actual}
    for row in actual:
        assert row.total == totals[row.type]
        assert (
            abs(row.messages - exact_counts[row[:2]])
            <= row.total / 2000
            <= exact_counts[row[:2]]
        )


def test_frequent_phones(spark, data_dir):
    exact_counts = Counter(
        (r["type"], r["phone"])
        for r in by_hand.parse_records(read_deliveries(data_dir))
        if r["phone"]
    )
    assert_frequent_counts_within_bounds(
        estimates.approx_frequent_phones(spark, data_dir).collect(), exact_counts
    )


def test_frequent_phones_when_cardinality_exceeds_sketch_capacity(spark):
    phone = F.floor(F.pow(10, 8 * F.pmod(F.xxhash64("id"), 10**9) / 10**9)).cast(
        "string"
    )
    records_df = spark.range(400_000, numPartitions=8).select(
        F.lit("affected").alias("type"), phone.alias("phone")
    )
    assert_frequent_counts_within_bounds(
        frequent_phones(records_df).collect(),
        Counter(("affected", p) for p in records_df.toArrow()["phone"].to_pylist()),
    )


def test_approx_known_phones_has_no_false_negatives(spark, data_dir):
    known_phones = {
        row[side]
        for row in read_rows(data_dir, "matched_history")
        for side in ("affected_phone", "volunteer_phone")
    }
    known_phones |= {row["phone"] for row in read_rows(data_dir, "unmatched_history")}
    search_counts = Counter(
        row["phone"] for row in read_rows(data_dir, "phone_searches") if row["phone"]
    )
    actual = estimates.approx_known_phones(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(search_counts.items())
    positives = {row.phone for row in actual if row.maybe_known}
    assert positives >= known_phones & search_counts.keys()
    assert (
        len(positives - known_phones)
        <= 0.02 * len(search_counts.keys() - known_phones) + 3
    )


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    phones_df = spark.range(200_000).select(
        "id",
        F.concat(F.lit("+34-"), F.pmod(F.xxhash64("id"), 10**9).cast("string")).alias(
            "phone"
        ),
    )
    known_df = write_and_reload(
        phones_df.filter("id < 100000").select("phone"), f"{tmp_path}/phones"
    )
    bloom_filter_df = write_and_reload(
        membership.build_bloom_filter(known_df, "phone"), f"{tmp_path}/summary"
    )
    flagged_df = membership.with_membership_flag(
        phones_df, "phone", bloom_filter_df, "maybe"
    )
    positive_counts = dict(
        flagged_df.groupBy(F.col("id") < 100_000).agg(F.count_if("maybe")).collect()
    )
    assert positive_counts[True] == 100_000 and positive_counts[False] < 1_000
    size_bytes = {
        name: sum(file.stat().st_size for file in Path(tmp_path, name).iterdir())
        for name in ("phones", "summary")
    }
    assert size_bytes["summary"] < size_bytes["phones"] / 2


def test_samples_five_contacts_per_stratum_regardless_of_row_order(spark, data_dir):
    rows = read_rows(data_dir, "matched_history")
    contacts = {
        (r["city"], r["necessity"], r["affected_phone"], r["volunteer_phone"])
        for r in rows
    }
    stratum_sizes = Counter(contact[:2] for contact in contacts if all(contact[2:]))
    sample = collect_rows(
        follow_up_sample(DataFolder(spark, data_dir)["matched_history"])
    )
    expected_ranks = [
        (*stratum, i + 1, size)
        for stratum, size in stratum_sizes.items()
        for i in range(min(5, size))
    ]
    assert_rows_equal([row[:4] for row in sample], expected_ranks)
    assert len(
        {(*row[:2], *row[4:]) for row in sample if all(row[4:])} & contacts
    ) == len(sample)
    assert_rows_equal(
        follow_up_sample(
            make_df(
                spark, random.Random(1).sample(rows, len(rows)) + rows[:50], MATCHED
            )
        ),
        sample,
    )


def test_sampling_is_uniform_despite_duplicate_contacts(spark):
    rows = [
        {
            "city": str(city),
            "necessity": "n",
            "affected_phone": str(contact),
            "volunteer_phone": "v",
        }
        for city, contact in product(range(600), [0] * 10 + list(range(10)))
    ]
    sample_counts = Counter(
        row.affected_phone
        for row in follow_up_sample(make_df(spark, rows, MATCHED)).collect()
    )
    assert len(sample_counts) == 10 and all(
        250 < count < 350 for count in sample_counts.values()
    )
