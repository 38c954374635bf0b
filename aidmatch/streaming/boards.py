"""Incrementally updated summary tables that let the map and search avoid scanning the result tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aidmatch.functions.text import is_filled
from aidmatch.operators.frames import explode_rows, union_by_name
from aidmatch.reports.alerts import alerts_with_valid_coordinates
from aidmatch.reports.searches import status_from_counts
from aidmatch.sources.keyed import KeyedTable
from aidmatch.streaming.runtime import StreamSettings
from aidmatch.streaming.sinks import merge_each_batch

_ALERT_CENTRES_SCHEMA = (
    "city STRING, alerts BIGINT, latitude DOUBLE, longitude DOUBLE, "
    "south DOUBLE, north DOUBLE, west DOUBLE, east DOUBLE"
)
_PHONE_BOARD_SCHEMA = "phone STRING, pairs_as_affected BIGINT, pairs_as_volunteer BIGINT, expired BIGINT, status STRING"
_PHONE_COUNT_COLUMNS = ("pairs_as_affected", "pairs_as_volunteer", "expired")


def alert_centres(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed table of alert count, centroid and bounding box per city."""

    def build_agg_exprs() -> list[Column]:
        alert_count = F.col("alerts")
        return [
            F.sum(alert_count).alias("alerts"),
            (F.sum(F.col("latitude") * alert_count) / F.sum(alert_count)).alias(
                "latitude"
            ),
            (F.sum(F.col("longitude") * alert_count) / F.sum(alert_count)).alias(
                "longitude"
            ),
            F.min("south").alias("south"),
            F.max("north").alias("north"),
            F.min("west").alias("west"),
            F.max("east").alias("east"),
        ]

    return KeyedTable(spark, path, _ALERT_CENTRES_SCHEMA, ["city"], build_agg_exprs)


def start_alert_centres(
    unmatched_df: DataFrame, path: str, settings: StreamSettings
) -> StreamingQuery:
    """Start a query that updates ``alert_centres`` at ``path`` from a stream of the unmatched table."""
    deltas_df = alerts_with_valid_coordinates(unmatched_df).select(
        "city",
        F.lit(1).cast("long").alias("alerts"),
        *(
            F.col("affected_latitude").alias(name)
            for name in ("latitude", "south", "north")
        ),
        *(
            F.col("affected_longitude").alias(name)
            for name in ("longitude", "west", "east")
        ),
    )
    return merge_each_batch(
        deltas_df, alert_centres(unmatched_df.sparkSession, path), settings
    )


def phone_board(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed table of match counts by side, expired record count and status per phone number."""

    def build_agg_exprs() -> list[Column]:
        pair_count = F.sum("pairs_as_affected") + F.sum("pairs_as_volunteer")
        return [
            *(F.sum(name).alias(name) for name in _PHONE_COUNT_COLUMNS),
            status_from_counts(pair_count, F.sum("expired")).alias("status"),
        ]

    return KeyedTable(spark, path, _PHONE_BOARD_SCHEMA, ["phone"], build_agg_exprs)


def phone_board_deltas(matched_df: DataFrame, unmatched_df: DataFrame) -> DataFrame:
    """Convert matched and unmatched records to count increments for ``phone_board``."""
    affected_delta = {
        "phone": F.col("affected_phone"),
        "pairs_as_affected": 1,
        "pairs_as_volunteer": 0,
    }
    volunteer_delta = {
        "phone": F.col("volunteer_phone"),
        "pairs_as_affected": 0,
        "pairs_as_volunteer": 1,
    }
    paired_df = matched_df.select(explode_rows(affected_delta, volunteer_delta))
    expired_df = unmatched_df.select("phone", F.lit(1).alias("expired"))
    return (
        union_by_name(paired_df, expired_df)
        .filter(is_filled("phone"))
        .fillna(0, list(_PHONE_COUNT_COLUMNS))
    )


def start_phone_board(
    matched_df: DataFrame, unmatched_df: DataFrame, path: str, settings: StreamSettings
) -> StreamingQuery:
    """Start a query that updates ``phone_board`` at ``path`` from streams of both result tables."""
    table = phone_board(matched_df.sparkSession, path)
    return merge_each_batch(
        phone_board_deltas(matched_df, unmatched_df), table, settings
    )
