"""Tests for the monitor, report, intake and board streaming jobs, with restarts between input chunks."""

import json
import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from aidmatch import schemas
from aidmatch.operators.messages import payload_size
from aidmatch.plans import sql
from aidmatch.plans.catalog import QUERIES
from aidmatch.schemas import OFFER, REQUEST
from aidmatch.sources.files import HadoopFileSystem
from aidmatch.sources.folder import TABLES, DataFolder
from aidmatch.sources.tables import (
    append_result,
    read_result,
    stream_result,
    stream_table,
)
from aidmatch.sources.topics import Topics
from aidmatch.streaming import boards, intake, monitors
from aidmatch.streaming.minutes import start_minute_report
from aidmatch.streaming.runtime import (
    END_OF_TIME,
    HOLD_OPEN_SECONDS,
    StreamSettings,
    start_parquet_sink,
    send_heartbeat,
    await_queries,
)
from aidmatch.streaming.sinks import append_each_batch
from tests.ahead import run_cases
from tests.build import (
    append_file,
    time_at,
    write_deliveries,
    make_delivery,
    failing_after,
    make_df,
    split_into_chunks,
    to_naive_utc,
    read_deliveries,
    read_rows,
)
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows

MONITORS = {
    "stream_demand_gap": monitors.MONITORS["demand_gap"],
    "stream_surge_alerts": monitors.MONITORS["surge_alerts"],
    "stream_caller_sessions": monitors.MONITORS["caller_sessions"],
}


@pytest.fixture
def topics(tmp_path) -> Topics:
    return Topics.under(f"{tmp_path}/topics")


@pytest.fixture
def settings(tmp_path, configure) -> StreamSettings:
    configure({"spark.sql.shuffle.partitions": "2"})
    return StreamSettings(f"{tmp_path}/checkpoint")


@pytest.fixture
def watch(spark, tmp_path, topics, settings):
    """Provide a helper that appends deliveries, runs a monitor until it catches up, and returns its cumulative output."""

    def run_monitor(monitor, deliveries, heartbeat_ts=None):
        write_deliveries(topics, deliveries)
        if heartbeat_ts:
            send_heartbeat(spark, settings, heartbeat_ts)
        stream_df = monitor(topics.stream(spark), settings)
        await_queries(start_parquet_sink(stream_df, f"{tmp_path}/out", settings))
        return read_result(spark, f"{tmp_path}/out", stream_df.schema)

    return run_monitor


def delete_last_commit(settings: StreamSettings) -> None:
    """Delete the latest checkpoint commit so Spark replays that micro-batch, simulating a crash just before commit."""
    commits_dir = Path(settings.checkpoint, "progress", "commits")
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("query", MONITORS)
def test_monitor_resumes_from_checkpoint(watch, awkward_dir, query):
    *earlier_chunks, last_chunk = split_into_chunks(
        read_deliveries(awkward_dir), 3, "publish_ts"
    )
    for chunk in earlier_chunks:
        partial_count = watch(MONITORS[query], chunk).count()
    final_df = watch(MONITORS[query], last_chunk, END_OF_TIME)
    assert 0 < partial_count < final_df.count()
    assert_matches_sql(final_df, awkward_dir, sql.build_statement(query))


def test_watermark_advances_with_slower_topic_and_heartbeats(watch):
    def collect_closed_windows(deliveries, heartbeat_ts=None):
        return sorted(
            collect_rows(
                watch(monitors.throughput, deliveries, heartbeat_ts).select(
                    "window_start", "type"
                )
            )
        )

    assert (
        collect_closed_windows(
            [
                make_delivery(REQUEST, 1, time_at()),
                make_delivery(REQUEST, 2, time_at(9)),
                make_delivery(OFFER, 1, time_at(0, 59)),
            ]
        )
        == []
    )
    later_deliveries = [
        make_delivery(REQUEST, 3, time_at(9)),
        make_delivery(OFFER, 2, time_at(1)),
    ]
    assert collect_closed_windows(later_deliveries) == [
        (to_naive_utc(time_at()), REQUEST),
        (to_naive_utc(time_at()), OFFER),
    ]
    assert collect_closed_windows([], time_at(9, 59))[2:] == [
        (to_naive_utc(time_at(1)), OFFER)
    ]


def test_heartbeat_closes_window_held_open_by_allowed_lateness(
    spark, tmp_path, topics, settings
):
    settings = replace(settings, lateness_seconds=600)
    closed_windows = []
    for minutes, heartbeat_ts in (((0, 10.9), None), ((0,), time_at(1))):
        write_deliveries(
            topics,
            [
                make_delivery(message_type, 1, time_at(minute))
                for message_type in (REQUEST, OFFER)
                for minute in minutes
            ],
        )
        if heartbeat_ts:
            send_heartbeat(spark, settings, heartbeat_ts)
        stream_df = monitors.throughput(topics.stream(spark), settings)
        await_queries(start_parquet_sink(stream_df, f"{tmp_path}/out", settings))
        closed_windows.append(
            collect_rows(
                read_result(spark, f"{tmp_path}/out", stream_df.schema).select(
                    "window_start", "deliveries"
                )
            )
        )
    assert closed_windows == [[], [(to_naive_utc(time_at()), 2)] * 2]


def test_event_at_exact_gap_duration_extends_session_across_restart(watch):
    def make_calls(*seconds):
        return [
            make_delivery(
                REQUEST, 1, time_at(0, second), phone="p", necessity=str(second % 2)
            )
            for second in seconds
        ]

    watch(monitors.caller_sessions, make_calls(0, 420), time_at(0, 840))
    sessions_df = watch(
        monitors.caller_sessions, make_calls(840, 1260.000001), END_OF_TIME
    )
    assert_rows_equal(
        sessions_df.select("first_ts", "messages", "necessities"),
        [
            (to_naive_utc(time_at()), 3, 1),
            (to_naive_utc(time_at(0, 1260.000001)), 1, 1),
        ],
    )


def test_late_deliveries_are_counted_and_stored(spark, tmp_path, topics, settings):
    boundary_delivery = make_delivery(REQUEST, 1, time_at(0, 30)) | {
        "received_ts": time_at(1)
    }
    write_deliveries(
        topics,
        [
            boundary_delivery,
            make_delivery(REQUEST, 2, time_at())
            | {"received_ts": time_at(0, 59.999999)},
            make_delivery(REQUEST, 3, time_at(), b""),
        ],
    )
    send_heartbeat(spark, settings, END_OF_TIME)
    await_queries(start_minute_report(topics.stream(spark), str(tmp_path), settings))
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/report"),
        [(REQUEST, to_naive_utc(time_at()), 1, 1, 1)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/late").select("message_id", "value"),
        [(1, boundary_delivery["value"])],
    )


def test_report_counts_every_delivery_across_batches_in_arrival_order(
    spark, tmp_path, topics, settings, sample_dir
):
    settings = replace(settings, lateness_seconds=HOLD_OPEN_SECONDS)
    deliveries = read_deliveries(sample_dir)
    chunks = split_into_chunks(deliveries, 8, "received_ts")
    for run_chunks in (chunks[:5], chunks[5:], []):
        for chunk in run_chunks:
            write_deliveries(topics, chunk)
        if not run_chunks:
            send_heartbeat(spark, settings, END_OF_TIME)
        await_queries(
            start_minute_report(
                topics.stream(spark, files_per_batch=1), str(tmp_path), settings
            )
        )
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert_matches_sql(report_df, sample_dir, sql.build_statement("emit_on_close"))
    assert report_df.selectExpr("sum(usable + invalid + late)").first()[0] == len(
        deliveries
    )


def test_deliveries_after_window_close_produce_corrections(
    spark, tmp_path, topics, settings
):
    late_deliveries = [
        make_delivery(REQUEST, 3, time_at(0, 5)) | {"received_ts": time_at(9)},
        make_delivery(OFFER, 2, time_at(0, 6), b""),
    ]
    for chunk in (
        [
            make_delivery(REQUEST, 1, time_at()),
            make_delivery(REQUEST, 2, time_at(5)),
            make_delivery(OFFER, 1, time_at(5)),
        ],
        late_deliveries,
    ):
        write_deliveries(topics, chunk)
        await_queries(
            start_minute_report(topics.stream(spark), str(tmp_path), settings)
        )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/report"),
        [(REQUEST, to_naive_utc(time_at()), 1, 0, 0)],
    )
    expected_corrections = [
        (REQUEST, to_naive_utc(time_at()), 0, 0, 1),
        (OFFER, to_naive_utc(time_at()), 0, 1, 0),
    ]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/corrections"), expected_corrections
    )


@pytest.fixture(scope="module")
def runs_file_by_file(request, spark, awkward_dir, tmp_path_factory):
    """Check each query against its reference SQL, with tables randomly split into three files and read one file per batch."""
    input_dir = tmp_path_factory.mktemp("shuffled")
    for table in (
        "request_messages",
        "offer_messages",
        "matched_history",
        "unmatched_history",
    ):
        rows = read_rows(awkward_dir, table)
        for chunk in split_into_chunks(random.Random(1).sample(rows, len(rows)), 3):
            append_file(input_dir / f"{table}.parquet", chunk, TABLES[table])

    def check_query(query: str) -> None:
        session = spark.newSession()
        session.conf.set("aidmatch.filesPerBatch", "1")
        session.conf.set("spark.sql.shuffle.partitions", "2")
        assert_matches_sql(
            QUERIES[query](session, str(input_dir)),
            awkward_dir,
            sql.build_statement(query),
        )

    return run_cases(request, check_query, "query")


def test_call_intake_publishes_exactly_once_across_reruns_appends_and_crash(
    spark, tmp_path, topics, settings, awkward_dir
):
    call_logs = DataFolder(spark, str(tmp_path))
    cities_df = DataFolder(spark, awkward_dir)["cities"]
    calls_by_table = {
        table: read_rows(awkward_dir, table)
        for table in ("feed_requests", "feed_offers")
    }

    def run_intake(chunk_index: int | None = None) -> None:
        for table, rows in calls_by_table.items() if chunk_index is not None else ():
            append_file(
                call_logs.path(table),
                split_into_chunks(rows, 2)[chunk_index],
                TABLES[table],
            )
        await_queries(
            intake.start_call_intake(
                *map(call_logs.stream, calls_by_table), cities_df, topics, settings
            )
        )

    run_intake(0)
    run_intake()
    with failing_after(HadoopFileSystem, "move", 1), pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        run_intake(1)
    run_intake()
    requests, offers = calls_by_table.values()
    expected = [(REQUEST, call["request_id"]) for call in requests] + [
        (OFFER, call["offer_id"]) for call in offers
    ]
    assert_rows_equal(topics.read(spark).select("type", "message_id"), expected)


def test_recovery_publishes_repaired_messages_once_and_quarantines_the_rest(
    spark, tmp_path, topics, settings
):
    valid_payload = make_delivery(OFFER, 1, time_at(), name="Ana")["value"]
    truncated_payload = b'{"city": "rib'
    quarantined = [
        make_delivery(OFFER, 1, time_at(), b"[%s]" % valid_payload),
        make_delivery(REQUEST, 2, time_at(), truncated_payload),
    ]
    append_file(
        tmp_path / "in",
        [row | {"reason": "as found"} for row in quarantined],
        schemas.QUARANTINE,
    )
    for _ in range(2):
        stream_df = stream_table(spark, f"{tmp_path}/in", schemas.QUARANTINE)
        await_queries(
            intake.start_recovery(stream_df, topics, f"{tmp_path}/out", settings)
        )
        delete_last_commit(settings)
    published = [
        (row.type, row.message_id, json.loads(row.value))
        for row in topics.read(spark).collect()
    ]
    assert published == [(OFFER, 1, json.loads(valid_payload))]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/quarantine").select("value", "reason"),
        [(truncated_payload, "as found")],
    )


def test_deduplicates_across_restarts(spark, tmp_path, topics, settings, awkward_dir):
    output_topics = Topics.under(f"{tmp_path}/clean")
    deliveries = read_deliveries(awkward_dir)
    for chunk in (deliveries[::2], deliveries):
        write_deliveries(topics, chunk)
        await_queries(
            intake.start_deduplication(topics.stream(spark), output_topics, settings)
        )
    deduplicated_df = output_topics.read(spark).select(
        "type", "message_id", "publish_ts", payload_size()
    )
    assert_matches_sql(
        deduplicated_df, awkward_dir, sql.build_statement("stream_drop_redeliveries")
    )


def test_deduplicates_within_state_retention_period(spark, tmp_path, topics, settings):
    output_topics = Topics.under(f"{tmp_path}/clean")
    original = make_delivery(REQUEST, 1, time_at())
    for chunk in (
        [original, original],
        [
            original | {"received_ts": time_at(50)},
            make_delivery(REQUEST, 2, time_at(50)),
        ],
    ):
        write_deliveries(topics, chunk)
        await_queries(
            intake.start_deduplication(
                topics.stream(spark), output_topics, settings, memory_seconds=3600
            )
        )
    assert_rows_equal(output_topics.read(spark).select("message_id"), [(1,), (2,)])


def test_form_intake_resumes_and_preserves_other_producers_messages(
    spark, tmp_path, topics, settings, awkward_dir
):
    data = DataFolder(spark, awkward_dir)
    input_path = f"{tmp_path}/inbox"
    rejected_path = f"{tmp_path}/rejected"
    write_deliveries(topics, [make_delivery(REQUEST, -1, time_at())])
    for chunk in split_into_chunks(read_rows(awkward_dir, "registrations"), 2):
        append_file(input_path, chunk, schemas.REGISTRATIONS)
        stream_df = stream_table(spark, input_path, schemas.REGISTRATIONS)
        await_queries(
            intake.start_form_intake(
                stream_df,
                data["cities"],
                data["need_labels"],
                topics,
                rejected_path,
                settings,
            )
        )
        delete_last_commit(settings)

    published_df = topics.read(spark).select(
        F.col("message_id").alias("id"),
        F.col("type").alias("topic"),
        F.col("value").cast("string"),
    )
    assert published_df.filter("id = -1").count() == 1
    accepted_sql = f"SELECT registration_id AS id, topic, value FROM ({sql.build_statement('publish_registrations')})"
    assert_matches_sql(published_df.filter("id >= 0"), awkward_dir, accepted_sql)
    validation_sql = sql.build_statement("validate_registrations")
    rejected_sql = f"SELECT registration_id, reject_reason FROM ({validation_sql}) WHERE NOT accepted"
    assert_matches_sql(
        spark.read.parquet(rejected_path).select("registration_id", "reject_reason"),
        awkward_dir,
        rejected_sql,
    )


def test_boards_resume_and_skip_replayed_batches(
    spark, tmp_path, settings, awkward_dir
):
    result_schemas = {
        "matched_history": schemas.MATCHED,
        "unmatched_history": schemas.UNMATCHED,
    }
    phones_path = f"{tmp_path}/phones"
    centres_path = f"{tmp_path}/centres"
    for chunk_index in range(3):
        for table, schema in result_schemas.items():
            append_file(
                tmp_path / table,
                split_into_chunks(read_rows(awkward_dir, table), 3)[chunk_index],
                schema,
            )
        matched_df, unmatched_df = (
            stream_table(spark, f"{tmp_path}/{table}", schema)
            for table, schema in result_schemas.items()
        )
        await_queries(
            boards.start_phone_board(
                matched_df, unmatched_df, phones_path, settings.part("phones")
            )
        )
        await_queries(
            boards.start_alert_centres(
                unmatched_df, centres_path, settings.part("centres")
            )
        )
        for job in ("phones", "centres"):
            delete_last_commit(settings.part(job))
    assert_matches_sql(
        boards.phone_board(spark, phones_path).read(),
        awkward_dir,
        sql.build_statement("stream_phone_board"),
    )
    assert_matches_sql(
        boards.alert_centres(spark, centres_path).read(),
        awkward_dir,
        sql.build_statement("stream_alert_centres"),
    )

    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        await_queries(
            boards.start_alert_centres(
                unmatched_df, centres_path, settings.part("fresh")
            )
        )


def test_board_can_start_before_source_table_exists(spark, tmp_path, settings):
    source_path = f"{tmp_path}/unmatched"
    centres_path = f"{tmp_path}/centres"
    alert = {
        "type": REQUEST,
        "city": "ribera",
        "affected_latitude": 1.0,
        "affected_longitude": 2.0,
    }
    stream_df = stream_result(spark, source_path, schemas.UNMATCHED)
    query = boards.start_alert_centres(
        stream_df, centres_path, replace(settings, trigger_seconds=0)
    )
    try:
        query.processAllAvailable()
        append_result(
            make_df(spark, [alert], schemas.UNMATCHED), source_path, schemas.UNMATCHED
        )
        append_file(
            f"{source_path}/_work-of-another-writer", [alert], schemas.UNMATCHED
        )
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        boards.alert_centres(spark, centres_path).read().select("city", "alerts"),
        [("ribera", 1)],
    )


def test_batch_callback_runs_with_aqe_enabled_for_skew_handling(
    spark, topics, settings
):
    aqe_settings = []

    def capture_aqe_setting(batch):
        aqe_settings.append(
            batch.rows.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )
        return {}

    write_deliveries(topics, [make_delivery(REQUEST, 1, time_at())])
    await_queries(
        append_each_batch(
            topics.stream(spark)[REQUEST], capture_aqe_setting, {}, settings
        )
    )
    assert aqe_settings == ["true"]


def test_starting_job_preserves_session_config(spark, watch):
    original_conf = spark.conf.getAll
    watch(monitors.throughput, [])
    assert spark.conf.getAll == original_conf
