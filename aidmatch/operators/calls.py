"""Transform call desk logs into messages. Inputs may be batch or streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidmatch.functions.clock import format_timestamp
from aidmatch.functions.geo import finite
from aidmatch.functions.phones import format_phone
from aidmatch.functions.strict_json import to_json_object
from aidmatch.functions.text import fold_accents, format_person_id
from aidmatch.operators.frames import union_by_name
from aidmatch.schemas import MATCH_KEY, OFFER, REQUEST

# Call desk message fields, in serialization order.
_SHARED_FIELDS = (
    "timestamp",
    "name",
    "phone",
    "category",
    "message",
    "necessity",
    "city",
    "disponibility",
)
REQUEST_FIELDS = ("affected_id", *_SHARED_FIELDS, "latitude", "longitude", "processed")
OFFER_FIELDS = ("volunteer_id", *_SHARED_FIELDS, "processed")
_NUMERIC_FIELD_TYPES = {
    "latitude": "DOUBLE",
    "longitude": "DOUBLE",
    "processed": "BIGINT",
}

# Fallback (latitude, longitude) for cities without a known centre.
UNKNOWN_CENTRE = (0.0, 0.0)


def _with_shared_fields(calls: DataFrame, side: str) -> DataFrame:
    return calls.withColumns(
        {
            f"{side}_id": format_person_id(side, f"{side}_no"),
            "timestamp": format_timestamp("created_ts"),
            "name": fold_accents("name"),
            "phone": format_phone(F.col("phone_number")),
            "processed": F.lit(0).cast("long"),
        }
    )


def request_messages(
    calls: DataFrame,
    cities: DataFrame,
    default_centre: tuple[float, float] = UNKNOWN_CENTRE,
) -> DataFrame:
    """Build the twelve request fields and the JSON ``value``, with coordinates offset from the city centre."""

    def resolve_coordinate(offset_col: str, centre_col: str, fallback: float) -> Column:
        return finite(
            F.col(offset_col) + F.coalesce(finite(F.col(centre_col)), F.lit(fallback))
        )

    coordinates = {
        "latitude": resolve_coordinate("lat_offset", "latitude", default_centre[0]),
        "longitude": resolve_coordinate("lon_offset", "longitude", default_centre[1]),
    }
    requests = _with_shared_fields(
        calls.join(cities, "city", "left"), REQUEST
    ).withColumns(coordinates)
    return requests.select(
        "request_id",
        "created_ts",
        *REQUEST_FIELDS,
        to_json_object(*REQUEST_FIELDS).alias("value"),
    )


def offer_messages(calls: DataFrame) -> DataFrame:
    """Build the ten offer fields and the JSON ``value``."""
    offers = _with_shared_fields(calls, OFFER)
    return offers.select(
        "offer_id",
        "created_ts",
        *OFFER_FIELDS,
        to_json_object(*OFFER_FIELDS).alias("value"),
    )


def parse_published_messages(
    envelopes: DataFrame, leading_columns: Sequence[Column], fields: Sequence[str]
) -> DataFrame:
    """Parse a producer's own messages, returning ``leading_columns``, the payload ``fields`` and the raw JSON."""
    schema = ", ".join(
        f"`{name}` {_NUMERIC_FIELD_TYPES.get(name, 'STRING')}" for name in fields
    )
    value = F.col("value").cast("string")
    return envelopes.withColumn("payload", F.from_json(value, schema)).select(
        *leading_columns, "payload.*", value
    )


def union_call_logs(request_calls: DataFrame, offer_calls: DataFrame) -> DataFrame:
    """Union both call logs, adding the side as ``type``, the ``entry_id`` and the caller's ``person_id``."""

    def with_identifiers(calls: DataFrame, side: str, id_col: str) -> DataFrame:
        person_id = format_person_id(side, f"{side}_no")
        return calls.withColumns(
            {"type": F.lit(side), "entry_id": F.col(id_col), "person_id": person_id}
        )

    return union_by_name(
        with_identifiers(request_calls, REQUEST, "request_id"),
        with_identifiers(offer_calls, OFFER, "offer_id"),
    )


def to_match_records(request_calls: DataFrame, offer_calls: DataFrame) -> DataFrame:
    """Project both call logs to the matcher's id, timestamp and key columns, skipping the JSON round trip."""
    return union_call_logs(request_calls, offer_calls).select(
        "type",
        F.col("entry_id").alias("message_id"),
        F.col("created_ts").alias("publish_ts"),
        *MATCH_KEY,
        F.lit(0).cast("long").alias("processed"),
    )
