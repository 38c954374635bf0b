import time
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from aidmatch import schemas
from aidmatch.operators import messages, outcomes
from aidmatch.operators.matching import RetryPolicy
from aidmatch.plans import sql
from aidmatch.schemas import MATCH_KEY, OFFER, REQUEST, SIDES
from aidmatch.sources.files import HadoopFileSystem
from aidmatch.sources.tables import read_matched, read_unmatched
from aidmatch.sources.topics import Topics
from aidmatch.sources.versions import VersionStore
from aidmatch.streaming import clocks, matcher
from aidmatch.streaming.clocks import keep_time
from aidmatch.streaming.matcher import (
    MatcherOutputs,
    start_matcher_from_folders,
    start_single_attempt,
    read_timed_outcomes,
    read_waiting_records,
)
from aidmatch.streaming.runtime import (
    END_OF_TIME,
    StreamSettings,
    send_heartbeat,
    await_queries,
)
from tests.build import (
    append_file,
    time_at,
    write_deliveries,
    make_delivery,
    to_naive_utc,
)
from tests.compare import assert_rows_equal


class MatcherHarness:
    """Manage a matcher's test directories. Each ``run`` starts the job, processes new input, and stops it."""

    def __init__(self, spark, folder: Path, **settings):
        self.spark = spark
        self.topics = Topics.under(f"{folder}/topics")
        self.outputs = MatcherOutputs.under(f"{folder}/results", with_retries=True)
        self.settings = StreamSettings(f"{folder}/checkpoint", **settings)

    def start(self, **options):
        return start_matcher_from_folders(
            self.spark, self.topics, self.outputs, self.settings, **options
        )

    def run(self, deliveries=(), complete_until=None, **options) -> None:
        if deliveries:
            write_deliveries(self.topics, deliveries)
        if complete_until:
            send_heartbeat(self.spark, self.settings, complete_until)
        await_queries(self.start(**options))

    @property
    def matched(self):
        return read_matched(self.spark, self.outputs.matched)

    @property
    def unmatched(self):
        return read_unmatched(self.spark, self.outputs.unmatched)

    def names(self) -> tuple[list, list]:
        pairs = self.matched.select("affected_name", "volunteer_name").collect()
        return sorted(map(tuple, pairs)), sorted(
            row.name for row in self.unmatched.collect()
        )


@pytest.fixture
def job(spark, tmp_path) -> MatcherHarness:
    return MatcherHarness(spark, tmp_path)


def make_named_delivery(side: str, name: str, publish_ts, **fields) -> dict:
    return make_delivery(side, 1, publish_ts, name=name, **fields)


PAIR_AND_UNMATCHED_DELIVERIES = [
    make_named_delivery(REQUEST, "r", time_at()),
    make_named_delivery(OFFER, "o", time_at(2)),
    make_named_delivery(REQUEST, "alone", time_at(), city="x"),
]


def test_retains_only_last_two_batches_when_windows_close(job):
    for minute in range(4):
        write_deliveries(
            job.topics,
            [make_named_delivery(side, "r", time_at(minute)) for side in SIDES],
        )
    job.run(files_per_batch=1)
    assert len(list(Path(job.settings.batches).iterdir())) == 2


def test_window_waits_for_slower_topic_and_late_messages_go_to_late_output(
    spark, tmp_path
):
    job = MatcherHarness(spark, tmp_path, idle_seconds=3600)
    job.run(
        [
            make_named_delivery(REQUEST, "r", time_at()),
            make_named_delivery(OFFER, "o", time_at(0, 59.999999)),
            make_named_delivery(REQUEST, "ahead", time_at(30)),
        ]
    )
    assert job.names() == ([], [])

    job.run(
        [
            make_named_delivery(OFFER, "just in time", time_at(0, 10)),
            make_named_delivery(OFFER, "elsewhere", time_at(1), city="x"),
        ]
    )
    assert job.names() == ([("r", "just in time"), ("r", "o")], [])
    assert sorted(
        row.name for row in read_waiting_records(spark, job.settings).collect()
    ) == ["ahead", "elsewhere"]

    late_delivery = make_named_delivery(OFFER, "too late", time_at(0, 20))
    job.run([late_delivery], complete_until=time_at(8))
    assert job.names() == ([("r", "just in time"), ("r", "o")], ["elsewhere"])
    assert_rows_equal(
        spark.read.parquet(job.outputs.late).select("type", "value"),
        [(OFFER, late_delivery["value"])],
    )


def test_windows_close_while_one_topic_is_idle(spark, job):
    requests = [
        make_named_delivery(REQUEST, f"{minute:03}", time_at(minute))
        for minute in range(120)
    ]
    for hourly_batch in (
        [make_named_delivery(OFFER, "o", time_at()), *requests[:60]],
        requests[60:],
    ):
        job.run(hourly_batch)
        assert read_waiting_records(spark, job.settings).count() == 8
    assert job.names() == ([("000", "o")], [f"{minute:03}" for minute in range(1, 112)])


def test_topic_with_backlog_is_not_treated_as_idle(job):
    write_deliveries(
        job.topics,
        [
            make_named_delivery(REQUEST, "r", time_at()),
            make_named_delivery(REQUEST, "ahead", time_at(120)),
        ],
    )
    write_deliveries(job.topics, [make_named_delivery(OFFER, "o", time_at())])
    job.run(files_per_batch=1)
    assert job.names() == ([("r", "o")], [])


def test_watermark_advances_while_both_topics_are_idle(spark, tmp_path):
    job = MatcherHarness(spark, tmp_path, trigger_seconds=1, idle_seconds=2)
    write_deliveries(job.topics, [make_named_delivery(REQUEST, "alone", time_at())])
    query = job.start(policy=RetryPolicy(window_seconds=1, max_attempts=1))
    with ThreadPoolExecutor() as pool:
        heartbeat_future = pool.submit(keep_time, spark, query, job.settings, 1)
        deadline = time.monotonic() + 120
        try:
            while job.names() != ([], ["alone"]):
                assert not heartbeat_future.done() and time.monotonic() < deadline
            query.processAllAvailable()
        finally:
            query.stop()


@pytest.mark.parametrize(("lateness_seconds", "minute"), [(0, 0), (3600, 30)])
def test_waiting_records_are_not_rewritten_when_no_window_closes(
    spark, tmp_path, lateness_seconds, minute
):
    job = MatcherHarness(spark, tmp_path, lateness_seconds=lateness_seconds)
    job.run([make_named_delivery(REQUEST, "first", time_at())])
    files_before = set(read_waiting_records(spark, job.settings).inputFiles())
    job.run([make_named_delivery(REQUEST, "second", time_at(minute))])
    waiting_df = read_waiting_records(spark, job.settings)
    assert waiting_df.count() == 2 and files_before < set(waiting_df.inputFiles())


@pytest.mark.parametrize(
    "cuts", [(), (2, 3, 4)], ids=["one batch", "cut between equal arrivals"]
)
def test_first_delivery_past_window_closes_it_for_both_topics(spark, tmp_path, cuts):
    job = MatcherHarness(spark, tmp_path, lateness_seconds=60)
    job.outputs = MatcherOutputs.under(f"{tmp_path}/results", with_logs=True)
    closed_ts = time_at(2, 5)
    deliveries = [
        make_delivery(REQUEST, 1, time_at()),
        make_delivery(
            REQUEST, 2, time_at(2), b"invalid, but it closes the first minute"
        )
        | {"received_ts": closed_ts},
        make_delivery(OFFER, 3, time_at(0, 10)) | {"received_ts": closed_ts},
        make_delivery(OFFER, 4, time_at(0, 20)) | {"received_ts": time_at(2, 6)},
        make_delivery(OFFER, 5, time_at(0, 30)) | {"received_ts": time_at(2, 7)},
        make_delivery(OFFER, 6, time_at(1, 30)) | {"received_ts": time_at(2, 8)},
    ]
    for start, end in pairwise((0, *cuts, len(deliveries))):
        job.run(
            deliveries[start:end],
            END_OF_TIME if end == len(deliveries) else None,
            by_arrival=True,
        )
    expected = [
        ("matched", to_naive_utc(time_at()), 1, 3, to_naive_utc(closed_ts)),
        ("late", to_naive_utc(time_at()), None, 4, to_naive_utc(closed_ts)),
        ("late", to_naive_utc(time_at()), None, 5, to_naive_utc(closed_ts)),
        ("expired", to_naive_utc(time_at(7)), None, 6, None),
    ]
    assert_rows_equal(
        read_timed_outcomes(spark, job.outputs).drop(*MATCH_KEY), expected
    )


def test_logged_run_groups_pairs_once_and_joins_close_times_without_shuffle(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    job = MatcherHarness(spark, tmp_path, lateness_seconds=60)
    job.outputs = MatcherOutputs.under(f"{tmp_path}/results", with_logs=True)
    null_key_deliveries = [
        make_named_delivery(side, "refused", time_at(5), city=None) for side in SIDES
    ]
    with patch.object(outcomes, "tiles", wraps=outcomes.tiles) as tiles_spy:
        job.run(
            PAIR_AND_UNMATCHED_DELIVERIES + null_key_deliveries,
            END_OF_TIME,
            by_arrival=True,
        )
    assert tiles_spy.call_count == 1
    assert job.names() == ([("r", "o")], ["alone"])
    assert_rows_equal(
        read_matched(spark, job.outputs.refused).select("city", "affected_name"),
        [(None, "refused")],
    )

    for max_windows, expect_shuffle in ((3, False), (2, True)):
        monkeypatch.setattr(clocks, "_MOST_BROADCAST_WINDOWS", max_windows)
        outcomes_df = read_timed_outcomes(spark, job.outputs).select(
            "outcome", "closed_ts"
        )
        assert (
            "SortMergeJoin"
            in outcomes_df._jdf.queryExecution().executedPlan().toString()
        ) == expect_shuffle
        assert_rows_equal(
            outcomes_df,
            [
                ("matched", to_naive_utc(time_at(5))),
                ("expired", None),
                ("refused", None),
            ],
        )


@pytest.mark.parametrize("by_arrival", [False, True])
def test_batch_is_not_rescanned_to_advance_watermark(spark, job, by_arrival):
    dataframe_cls = type(spark.range(0))
    with patch.object(
        dataframe_cls, "collect", autospec=True, side_effect=dataframe_cls.collect
    ) as collect_spy:
        job.run(
            [make_named_delivery(side, "r", time_at()) for side in SIDES],
            by_arrival=by_arrival,
        )
    scanned_files = {
        file
        for call in collect_spy.call_args_list
        for file in call.args[0].inputFiles()
    }
    waiting_df = read_waiting_records(spark, job.settings)
    assert waiting_df.count() == 2 and scanned_files.isdisjoint(waiting_df.inputFiles())


@pytest.mark.parametrize("by_arrival", [False, True])
def test_preserves_duplicates_and_null_keys_after_batches_without_valid_records(
    spark, job, by_arrival
):
    write_deliveries(job.topics, [])
    job.run(by_arrival=by_arrival)
    assert read_waiting_records(spark, job.settings).isEmpty()
    job.run([make_delivery(REQUEST, 1, time_at(), None)] * 2, by_arrival=by_arrival)
    assert read_waiting_records(spark, job.settings).isEmpty()

    null_key_deliveries = [
        make_named_delivery(side, None, time_at(), city=None) for side in SIDES
    ]
    job.run(
        (PAIR_AND_UNMATCHED_DELIVERIES + null_key_deliveries) * 2,
        END_OF_TIME,
        by_arrival=by_arrival,
    )
    assert job.names() == ([("r", "o")] * 4, ["alone"] * 2)
    assert_rows_equal(
        read_matched(spark, job.outputs.refused).select("city", "affected_name"),
        [(None, None)] * 4,
    )
    assert_rows_equal(
        spark.read.parquet(job.outputs.quarantine).select("reason", "value"),
        [("empty", None)] * 2,
    )


def test_preserves_existing_rows_and_schemas(spark, job):
    existing_pair = dict.fromkeys(
        [*MATCH_KEY, "affected_name", "volunteer_name"], "old"
    )
    append_file(job.outputs.matched, [existing_pair], schemas.MATCHED)
    append_file(
        job.outputs.unmatched, [{"type": OFFER, "name": "old"}], schemas.UNMATCHED
    )
    job.run(PAIR_AND_UNMATCHED_DELIVERIES, END_OF_TIME)
    assert job.names() == ([("old", "old"), ("r", "o")], ["alone", "old"])
    assert (
        spark.read.option("mergeSchema", True).parquet(job.outputs.matched).columns
        == schemas.MATCHED.names
    )


@pytest.mark.parametrize(
    ("owner", "method", "calls_that_work"),
    [
        (VersionStore, "complete", 0),
        (HadoopFileSystem, "move", 1),
        (VersionStore, "prune", 0),
    ],
    ids=["before the batch is complete", "between two tables", "after all tables"],
)
def test_crash_recovery_writes_output_exactly_once(
    job, monkeypatch, owner, method, calls_that_work
):
    successful_calls = iter([getattr(owner, method)] * calls_that_work)

    def simulate_crash(*_, **__):
        raise OSError("simulated crash")

    with monkeypatch.context() as patcher:
        patcher.setattr(
            owner,
            method,
            lambda *args, **kwargs: next(successful_calls, simulate_crash)(
                *args, **kwargs
            ),
        )
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            job.run(PAIR_AND_UNMATCHED_DELIVERIES, time_at(7))
    job.run()
    assert job.names() == ([("r", "o")], ["alone"])
    assert job.outputs.retries.read(job.spark).count() == 2 + 6


def test_running_job_processes_heartbeats(spark, tmp_path):
    job = MatcherHarness(spark, tmp_path, trigger_seconds=1)
    write_deliveries(job.topics, PAIR_AND_UNMATCHED_DELIVERIES)
    query = job.start()
    try:
        query.processAllAvailable()
        assert job.names() == ([], [])
        send_heartbeat(spark, job.settings, time_at(7))
        deadline = time.monotonic() + 120
        while job.names() != ([("r", "o")], ["alone"]):
            assert query.isActive and time.monotonic() < deadline
    finally:
        query.stop()


def test_skips_backlog_check_when_heartbeat_is_ahead_of_both_topics(spark, job):
    null_key_deliveries = [
        make_named_delivery(side, None, time_at(), city=None) for side in SIDES
    ]
    with patch.object(Topics, "holds_later", return_value=False) as backlog_check_mock:
        job.run(
            [
                *PAIR_AND_UNMATCHED_DELIVERIES,
                *null_key_deliveries,
                make_named_delivery(REQUEST, "later", time_at(30)),
            ]
            * 2,
            END_OF_TIME,
        )
    assert not backlog_check_mock.called
    assert job.names() == ([("r", "o")] * 4, ["alone", "alone", "later", "later"])
    assert read_matched(spark, job.outputs.refused).count() == 4


def test_counting_batch_splits_does_not_compute_window_close_times(spark, job):
    null_key_deliveries = [
        make_named_delivery(side, None, time_at(), city=None) for side in SIDES
    ]
    late_delivery = make_named_delivery(OFFER, "late", time_at()) | {
        "received_ts": time_at(3)
    }
    deliveries = [
        *PAIR_AND_UNMATCHED_DELIVERIES,
        *null_key_deliveries,
        make_delivery(REQUEST, 2, time_at(2), None),
        late_delivery,
    ] * 2
    with patch.object(matcher, "spread", wraps=matcher.spread) as spread_spy:
        job.run(deliveries, END_OF_TIME, by_arrival=True)
    assert (
        "Join"
        not in spread_spy.call_args.args[0]._jdf.queryExecution().analyzed().toString()
    )
    assert job.names() == ([("r", "o")] * 4, ["alone"] * 2)
    assert read_matched(spark, job.outputs.refused).count() == 4
    assert_rows_equal(
        spark.read.parquet(job.outputs.late).select("type", "message_id"),
        [(OFFER, 1)] * 2,
    )


def test_error_lists_missing_settings():
    with pytest.raises(ValueError, match="missing settings: matched, late"):
        MatcherOutputs("", "b", "c", "d", None)
    with pytest.raises(ValueError, match="missing settings: offers"):
        Topics("a", " ")
    with pytest.raises(ValueError, match="missing settings: checkpoint"):
        StreamSettings(None)


def test_rejects_retry_output_as_input(spark, job):
    with pytest.raises(ValueError, match="its own output"):
        start_matcher_from_folders(
            spark, job.outputs.retries, job.outputs, job.settings
        )


def test_rejects_output_table_with_mismatched_schema(job):
    append_file(job.outputs.matched, [], schemas.UNMATCHED)
    with pytest.raises(ValueError, match="lacks"):
        job.run(PAIR_AND_UNMATCHED_DELIVERIES)


def test_rejects_policy_change_while_records_are_waiting(job):
    job.run([make_named_delivery(side, "r", time_at(), city=side) for side in SIDES])
    with pytest.raises(ValueError, match="policy"):
        job.run(policy=RetryPolicy(window_seconds=30))
