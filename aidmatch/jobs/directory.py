"""Contact directory with each person's latest details, updated incrementally by day.

Rows are keyed by role and national number, regardless of how the phone number was formatted.
"""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aidmatch.functions.phones import national_number
from aidmatch.operators.registrations import ROLES
from aidmatch.sources.keyed import KeyedTable

_SCHEMA = (
    "user_type STRING, number STRING, registration_id BIGINT, name STRING, city STRING, disponibility STRING, "
    "first_ts TIMESTAMP, last_ts TIMESTAMP, submissions BIGINT"
)
_DETAIL_COLUMNS = ("registration_id", "name", "city", "disponibility")


def _combine() -> list[Column]:
    latest = F.max(F.struct("last_ts", *_DETAIL_COLUMNS))
    return [
        *(latest[name].alias(name) for name in _DETAIL_COLUMNS),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("submissions").alias("submissions"),
    ]


def _next_midnight(day: date) -> datetime:
    return datetime.combine(day + timedelta(days=1), time(), UTC)


def contact_directory(spark: SparkSession, path: str) -> KeyedTable:
    """Return the contact directory table stored at ``path``."""
    return KeyedTable(spark, path, _SCHEMA, ["user_type", "number"], _combine)


def update_directory(
    directory: KeyedTable, registrations_df: DataFrame, end_date: date
) -> None:
    """Upsert registrations from unprocessed UTC days, up to and including ``end_date``.

    The directory stores the last merged day as a high-water mark, so reruns are idempotent and missed days are
    backfilled by the next run. A day is never reprocessed, so pass it only once its data is complete.
    """
    is_pending = F.col("submitted_ts") < _next_midnight(end_date)
    if progress := directory.progress():
        last_merged_date = date.fromisoformat(progress["through"])
        if end_date <= last_merged_date:
            return
        is_pending &= F.col("submitted_ts") >= _next_midnight(last_merged_date)
    updates_df = registrations_df.filter(
        is_pending & F.col("user_type").isin(*ROLES)
    ).select(
        "user_type",
        national_number("phone").alias("number"),
        *_DETAIL_COLUMNS,
        F.col("submitted_ts").alias("first_ts"),
        F.col("submitted_ts").alias("last_ts"),
        F.lit(1).alias("submissions"),
    )
    directory.merge(
        updates_df.filter(F.isnotnull("number")), {"through": end_date.isoformat()}
    )
