"""UTC time arithmetic that is independent of the session time zone.

A *period* is an epoch-aligned tumbling window with an exclusive end, identified by its index.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Wire format of payload timestamps: yyyy-MM-ddTHH:mm:ssZ. Year 0000 is rejected as invalid.
_WIRE_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z\z"
)


def period_index(
    instant: Column | str, seconds: Column | int = SECONDS_PER_MINUTE
) -> Column:
    """Return the index of the period that contains ``instant``."""
    return F.floor(F.unix_seconds(instant) / seconds)


def period_start(period: Column, seconds: int = SECONDS_PER_MINUTE) -> Column:
    """Return the inclusive start timestamp of a period."""
    return F.timestamp_seconds(period * seconds)


def period_end(period: Column, seconds: int = SECONDS_PER_MINUTE) -> Column:
    """Return the exclusive end timestamp of a period."""
    return period_start(period + 1, seconds)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of ``instant``."""
    return F.date_from_unix_date(period_index(instant, SECONDS_PER_DAY).cast("int"))


def utc_week(instant: Column | str) -> Column:
    """Return the Monday of the UTC week that contains ``instant``."""
    return F.trunc(utc_day(instant), "week")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def format_timestamp(instant: Column | str) -> Column:
    """Format ``instant`` in the wire format, e.g. ``2025-03-03T08:15:02Z``, truncating fractional seconds."""
    utc_ntz = F.timestamp_add(
        "SECOND", F.unix_seconds(instant), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.concat(
        F.replace(utc_ntz.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z")
    )


def readable_day(text: Column | str) -> Column:
    """Parse the date from a payload timestamp. Return null unless it is a valid time in the exact wire format."""
    return F.when(
        F.regexp_like(text, F.lit(_WIRE_TIMESTAMP_PATTERN)),
        F.substring_index(text, "T", 1).try_cast("date"),
    )
