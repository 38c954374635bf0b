"""Streaming jobs that run over a data folder's tables until every window has closed.

The session setting ``aidmatch.filesPerBatch`` limits the number of files read per micro-batch.
Stored rows are not ordered by event time, so windows stay open until all input has been consumed.
"""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidmatch.operators import messages
from aidmatch.operators.frames import union_by_name
from aidmatch.plans.inputs import load_deliveries
from aidmatch.schemas import MATCH_KEY, QUARANTINE, REQUEST
from aidmatch.sources.folder import DataFolder
from aidmatch.sources.scratch import new_scratch_path
from aidmatch.sources.tables import (
    append_result,
    read_matched,
    read_table,
    read_unmatched,
    stream_table,
)
from aidmatch.sources.topics import Topics, tag_side
from aidmatch.streaming import boards, intake, matcher, monitors
from aidmatch.streaming.minutes import start_minute_report
from aidmatch.streaming.runtime import (
    HOLD_OPEN_SECONDS,
    StreamSettings,
    start_parquet_sink,
    run_to_completion,
    await_queries,
)


def _files_per_batch(spark: SparkSession) -> int:
    return int(spark.conf.get("aidmatch.filesPerBatch", "1000"))


def _prepare_run(spark: SparkSession) -> tuple[str, StreamSettings]:
    """Return an output path and settings to process all input, including old and out-of-order rows, then stop."""
    base_dir = new_scratch_path(spark, "stream")
    backfill_options = {
        "lateness_seconds": HOLD_OPEN_SECONDS,
        "idle_seconds": None,
        "earliest_day": date.min,
    }
    return f"{base_dir}/output", StreamSettings(
        f"{base_dir}/checkpoint", **backfill_options
    )


def _topic_streams(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return DataFolder(spark, data_dir).topics.stream(spark, _files_per_batch(spark))


def _table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return DataFolder(spark, data_dir).stream(table, _files_per_batch(spark))


def _run_matcher(
    spark: SparkSession, data_dir: str, with_retries: bool = False
) -> matcher.MatcherOutputs:
    topics, (output_dir, settings) = _topic_streams(spark, data_dir), _prepare_run(
        spark
    )
    outputs = matcher.MatcherOutputs.under(output_dir, with_retries)
    run_to_completion(
        spark, lambda: matcher.start_matcher(topics, outputs, settings), settings
    )
    return outputs


def _run_monitor(
    spark: SparkSession,
    monitor: Callable[..., DataFrame],
    source: DataFrame | Mapping[str, DataFrame],
) -> DataFrame:
    output_dir, settings = _prepare_run(spark)
    result_stream = monitor(source, settings)
    run_to_completion(
        spark, lambda: start_parquet_sink(result_stream, output_dir, settings), settings
    )
    return read_table(spark, output_dir, result_stream.schema)


def live_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match both topics as streams, with up to seven attempts, and return the matched table."""
    return read_matched(spark, _run_matcher(spark, data_dir).matched)


def live_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match both topics as streams and return the unmatched table of records that exhausted their attempts."""
    return read_unmatched(spark, _run_matcher(spark, data_dir).unmatched)


def retry_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match both topics as streams and return the messages in the retry topics, one per retry."""
    retries = _run_matcher(spark, data_dir, with_retries=True).retries.read(spark)
    return messages.decode(retries, ()).select(
        "type",
        "message_id",
        F.col("publish_ts").alias("retry_ts"),
        *MATCH_KEY,
        "processed",
        F.col("value").cast("string"),
    )


def match_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one matching attempt on both streams and return pairs and unpaired records in one tagged table."""
    topics, (output_dir, settings) = _topic_streams(spark, data_dir), _prepare_run(
        spark
    )
    run_to_completion(
        spark,
        lambda: matcher.start_single_attempt(topics, output_dir, settings),
        settings,
    )
    return spark.read.parquet(f"{output_dir}/outcomes")


def emit_on_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit counts of valid, invalid and late deliveries once per topic and one-minute window."""
    topics, (output_dir, settings) = _topic_streams(spark, data_dir), _prepare_run(
        spark
    )
    run_to_completion(
        spark, lambda: start_minute_report(topics, output_dir, settings), settings
    )
    return spark.read.parquet(f"{output_dir}/report")


def recover_quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages, republish those with fixable serialization errors, and return recovery status."""
    quarantine_path, (output_dir, settings) = new_scratch_path(
        spark, "quarantine"
    ), _prepare_run(spark)
    append_result(
        messages.invalid_deliveries(
            messages.decode(load_deliveries(spark, data_dir), ())
        ),
        quarantine_path,
        QUARANTINE,
    )
    quarantined = stream_table(
        spark, quarantine_path, QUARANTINE, _files_per_batch(spark)
    )
    await_queries(
        intake.start_recovery(
            quarantined, Topics.under(f"{output_dir}/topics"), output_dir, settings
        )
    )

    detail_fields = ("name", "phone", "message")
    envelope_cols = ("type", "message_id", "publish_ts")
    repaired = spark.read.parquet(f"{output_dir}/recovered").selectExpr(
        *envelope_cols, "reason AS fault", "repaired AS value"
    )
    recovered = messages.decode(repaired, detail_fields).withColumns(
        {"reason": F.col("fault"), "recovered": F.lit(True)}
    )
    unrecoverable = read_table(
        spark, f"{output_dir}/quarantine", QUARANTINE
    ).withColumn("recovered", F.lit(False))
    return union_by_name(recovered, unrecoverable).select(
        *envelope_cols,
        "reason",
        "recovered",
        *detail_fields,
        "necessity",
        "city",
        "disponibility",
        "processed",
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy both topics, dropping broker redeliveries, and return the deduplicated messages."""
    output_dir, settings = _prepare_run(spark)
    deduped_topics = Topics.under(output_dir)
    await_queries(
        intake.start_deduplication(
            _topic_streams(spark, data_dir), deduped_topics, settings
        )
    )
    return deduped_topics.read(spark).select(
        "type", "message_id", "publish_ts", messages.payload_size()
    )


def stream_demand_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare request and offer counts per city and necessity in a one-hour window sliding every 15 minutes."""
    return _run_monitor(spark, monitors.demand_gap, _topic_streams(spark, data_dir))


def stream_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each ten-minute window in which a city's requests spike above the prior hour's baseline."""
    requests = tag_side(_table_stream(spark, data_dir, "request_messages"), REQUEST)
    return _run_monitor(spark, monitors.surge_alerts, requests)


def stream_caller_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize messages by phone number to identify people who keep resending while they wait."""
    return _run_monitor(
        spark, monitors.caller_sessions, _topic_streams(spark, data_dir)
    )


def stream_alert_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the unmatched table and return each city's stored alert count, map centre and bounding box."""
    output_dir, settings = _prepare_run(spark)
    await_queries(
        boards.start_alert_centres(
            _table_stream(spark, data_dir, "unmatched_history"), output_dir, settings
        )
    )
    return boards.alert_centres(spark, output_dir).read()


def stream_phone_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both result tables and return the stored lookup table with one row per phone number."""
    output_dir, settings = _prepare_run(spark)
    result_streams = (
        _table_stream(spark, data_dir, table)
        for table in ("matched_history", "unmatched_history")
    )
    await_queries(boards.start_phone_board(*result_streams, output_dir, settings))
    return boards.phone_board(spark, output_dir).read()


def message_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to both topics and land every delivery, including its binary payload, in one raw table."""
    return _run_monitor(
        spark,
        lambda topics, _: union_by_name(*topics.values()),
        _topic_streams(spark, data_dir),
    ).select(
        "type",
        "message_id",
        "routing_key",
        "publish_ts",
        "received_ts",
        messages.payload_size(),
        F.md5("value").alias("checksum"),
    )


def publish_time_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit delivery and byte counts per topic and minute of publish time as the watermark closes each window."""
    return _run_monitor(spark, monitors.throughput, _topic_streams(spark, data_dir))
