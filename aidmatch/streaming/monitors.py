"""Streaming topic monitors. Each emits the rows of a window or session once, when the watermark passes its end.

They are windowed aggregations, so a hot city or phone key is partially aggregated before the shuffle and its
state stays small. Write a monitor's output with ``runtime.start_parquet_sink``, using the same settings.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidmatch.functions.text import is_filled
from aidmatch.operators.matching import DEFAULT_RETRY_POLICY
from aidmatch.operators.messages import (
    payload_size,
    is_offer,
    is_request,
    parse_deliveries,
)
from aidmatch.schemas import REQUEST
from aidmatch.streaming.runtime import (
    StreamSettings,
    to_publish_time,
    union_with_watermark,
)

SESSION_GAP_SECONDS = (
    DEFAULT_RETRY_POLICY.max_attempts * DEFAULT_RETRY_POLICY.window_seconds
)


def _watermarked_records(
    topics: Iterable[DataFrame], settings: StreamSettings
) -> DataFrame:
    return union_with_watermark(
        (parse_deliveries(deliveries_df, details=()) for deliveries_df in topics),
        settings,
    )


def _window_start(settings: StreamSettings) -> Column:
    return to_publish_time("window.start", settings).alias("window_start")


def throughput(topics: Mapping[str, DataFrame], settings: StreamSettings) -> DataFrame:
    """Count deliveries and payload bytes per topic and minute. Payloads are not parsed, so this is cheap to run continuously."""
    return (
        union_with_watermark(topics.values(), settings)
        .groupBy("type", F.window("event_ts", "1 minute"))
        .agg(F.count("*").alias("deliveries"), F.sum(payload_size()).alias("bytes"))
        .select("type", _window_start(settings), "deliveries", "bytes")
    )


def demand_gap(topics: Mapping[str, DataFrame], settings: StreamSettings) -> DataFrame:
    """Compare request and offer counts per city and necessity over a one-hour window sliding every 15 minutes."""
    return (
        _watermarked_records(topics.values(), settings)
        .groupBy(F.window("event_ts", "60 minutes", "15 minutes"), "city", "necessity")
        .agg(
            F.count_if(is_request()).alias("requests"),
            F.count_if(is_offer()).alias("offers"),
        )
        .select(_window_start(settings), "city", "necessity", "requests", "offers")
        .withColumn("gap", F.col("requests") - F.col("offers"))
    )


def surge_alerts(
    requests: DataFrame, settings: StreamSettings, at_least: int = 5, factor: int = 3
) -> DataFrame:
    """Return the ten-minute windows in which a city's request count exceeds ``factor`` times the previous hour's mean.

    One sliding window provides both counts: its last ten minutes are compared with its first sixty.
    Requests with a null city never trigger an alert.
    """
    current_period_start = F.col("window.start") + F.expr("INTERVAL 60 MINUTES")
    in_current_period = F.col("event_ts") >= current_period_start
    return (
        _watermarked_records([requests], settings)
        .select(F.window("event_ts", "70 minutes", "10 minutes"), "city", "event_ts")
        .groupBy("window", "city")
        .agg(
            F.count(F.when(in_current_period, F.col("city"))).alias("requests"),
            F.count_if(~in_current_period).alias("previous_hour"),
        )
        .filter(
            (F.col("requests") >= max(at_least, 1))
            & (6 * F.col("requests") > factor * F.col("previous_hour"))
        )
        .select(
            "city",
            to_publish_time(current_period_start, settings).alias("window_start"),
            "requests",
            "previous_hour",
        )
    )


def caller_sessions(
    topics: Mapping[str, DataFrame],
    settings: StreamSettings,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Sessionize messages by topic and phone. A gap of more than ``gap_seconds`` starts a new session."""
    streams_with_phone = (
        parse_deliveries(deliveries_df, ["phone"]).filter(is_filled("phone"))
        for deliveries_df in topics.values()
    )
    return (
        # A message exactly at a session's end still extends it, so the clock must be strictly past that end.
        union_with_watermark(streams_with_phone, settings, behind_seconds=1)
        .groupBy(
            "type", "phone", F.session_window("event_ts", f"{gap_seconds} seconds")
        )
        .agg(
            F.min("publish_ts").alias("first_ts"),
            F.max("publish_ts").alias("last_ts"),
            F.count("*").alias("messages"),
            F.size(F.collect_set("necessity")).cast("long").alias("necessities"),
        )
        .drop("session_window")
    )


# Monitor registry. Each function takes both topic streams and the job's settings.
MONITORS = {
    "throughput": throughput,
    "demand_gap": demand_gap,
    "surge_alerts": lambda topics, settings: surge_alerts(topics[REQUEST], settings),
    "caller_sessions": caller_sessions,
}
