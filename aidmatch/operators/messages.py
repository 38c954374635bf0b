"""Decode delivery payloads into typed records and encode records as JSON, for both batch and streaming.

A message is valid if it is a single strict JSON object in UTF-8 that has the three key fields (null is
allowed) and whose ``processed`` counter is absent or an integer literal. Invalid messages never fail a
job: they are tagged with a reason instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidmatch.functions import strict_json
from aidmatch.functions.text import is_filled
from aidmatch.operators.frames import (
    all_of,
    any_of,
    built_once,
    with_columns_evaluated_once,
)
from aidmatch.schemas import ENVELOPE, MATCH_KEY, OFFER, REQUEST

# Record fields other than the match key and the attempt counter.
TEXT_FIELDS = ("timestamp", "name", "phone", "category", "message")
COORDINATE_FIELDS = ("latitude", "longitude")
DETAIL_FIELDS = ("person_id", *TEXT_FIELDS, *COORDINATE_FIELDS)
RECORD_FIELDS = (
    "person_id",
    *TEXT_FIELDS,
    "necessity",
    "city",
    "disponibility",
    *COORDINATE_FIELDS,
    "processed",
)

_ID_FIELDS = {REQUEST: "affected_id", OFFER: "volunteer_id"}
_MAX_COUNTER = 2**63 - 1


@built_once
def is_request() -> Column:
    return F.col("type") == REQUEST


@built_once
def is_offer() -> Column:
    return F.col("type") == OFFER


def has_complete_key() -> Column:
    """True if no key field is null, as the matched table requires."""
    return all_of(F.isnotnull(field) for field in MATCH_KEY)


def payload_size() -> Column:
    """Return the payload size in bytes, or 0 for a null payload."""
    return (
        F.coalesce(F.octet_length("value"), F.lit(0)).cast("long").alias("byte_count")
    )


def incremented_counter() -> Column:
    """Return the attempt counter plus one, capped at the BIGINT maximum."""
    return F.least("processed", F.lit(_MAX_COUNTER - 1)) + 1


def _parse_coordinate(variant: Column) -> Column:
    is_number = ~F.schema_of_variant(variant).isin("STRING", "BOOLEAN")
    return F.when(is_number, variant.try_cast("double"))


def _is_integer(variant: Column, text: Column) -> Column:
    """True if the counter is an integer literal. Values beyond 64 bits must be checked against the JSON text."""
    overflows = F.abs(variant.try_cast("double")) >= _MAX_COUNTER
    all_digits = F.get_json_object(text, "$.processed").rlike(r"\A-?[0-9]+\z")
    variant_type = F.schema_of_variant(variant)
    return F.coalesce(
        (variant_type == "BIGINT")
        | ((variant_type != "STRING") & overflows & all_digits),
        F.lit(False),
    )


def _parse_counter(variant: Column) -> Column:
    """Parse an integer counter, defaulting to 0 and saturating on 64-bit overflow."""
    saturated = F.signum(variant.try_cast("double")).try_cast("long") * _MAX_COUNTER
    return F.coalesce(variant.try_cast("long"), saturated, F.lit(0))


@built_once
def _build_parse_columns(details: frozenset[str]) -> tuple[Column, dict[str, Column]]:
    """Build the expensive ``_parsed`` expression over the string ``value``, and the record fields derived from it.

    ``_parsed.payload`` holds the numeric fields in their expected types. Where that may lose the original value,
    they are reparsed into ``_parsed.sent`` as variants, which is much more expensive. Otherwise ``sent`` is null.
    """
    text_fields = [name for name in TEXT_FIELDS if name in details]
    coordinates = [name for name in COORDINATE_FIELDS if name in details]
    id_fields = list(_ID_FIELDS.values()) if "person_id" in details else []
    numeric_types = {"processed": "BIGINT"} | dict.fromkeys(coordinates, "DOUBLE")
    field_types = (
        dict.fromkeys([*MATCH_KEY, *text_fields, *id_fields], "STRING") | numeric_types
    )
    text = F.col("value")
    payload = F.col("_parsed.payload")
    raw = F.col("_parsed.sent")

    def with_variant_fallback(typed: Column) -> Column:
        maybe_null = typed["processed"].isNull() & text.contains("null")
        maybe_signed_zero = (typed[name] == 0 for name in coordinates)
        needs_reparse = any_of(
            [
                ~strict_json.is_parsed_without_error(typed),
                maybe_null,
                *maybe_signed_zero,
            ]
        )
        variants = strict_json.parse_json_object(
            text, dict.fromkeys(numeric_types, "VARIANT"), defaults={}
        )
        return F.struct(
            typed.alias("payload"), F.when(needs_reparse, variants).alias("sent")
        )

    typed = strict_json.parse_json_object(
        text, field_types, defaults=dict.fromkeys([*text_fields, *id_fields], "")
    )
    fields = {name: payload[name] for name in [*MATCH_KEY, *text_fields]}
    fields |= {
        name: F.when(raw.isNull(), payload[name]).otherwise(
            _parse_coordinate(raw[name])
        )
        for name in coordinates
    }
    counter = F.coalesce(payload["processed"], F.lit(0))
    fields["processed"] = F.when(raw.isNull(), counter).otherwise(
        _parse_counter(raw["processed"])
    )
    if id_fields:
        fields["person_id"] = F.when(
            is_request(), payload[_ID_FIELDS[REQUEST]]
        ).otherwise(payload[_ID_FIELDS[OFFER]])
    return F.transform(F.array(typed), with_variant_fallback)[0], {
        name: fields[name] for name in RECORD_FIELDS if name in fields
    }


@built_once
def _invalid_reason() -> Column:
    """Return a parsed message's first validation error. The text is rescanned only if the parse is ambiguous."""
    text = F.col("value")
    payload = F.col("_parsed.payload")
    raw = F.col("_parsed.sent")
    parsed_ok = strict_json.is_parsed_without_error(
        payload
    ) | strict_json.is_parsed_without_error(raw)
    null_in_key = any_of(payload[name].isNull() for name in MATCH_KEY)
    skip_counter_check = raw["processed"].isNull() & (
        parsed_ok | ~strict_json.has_fields(text, ["processed"])
    )
    return (
        F.when(~is_filled(text), "empty")
        .when(strict_json.decode_utf8(text).isNull(), "bad_utf8")
        .when(
            ~F.coalesce(strict_json.is_single_json_value(text), parsed_ok), "bad_json"
        )
        .when(~strict_json.starts_with_open_brace(text), "not_object")
        .when(null_in_key & ~strict_json.has_fields(text, MATCH_KEY), "missing_key")
        .when(~skip_counter_check & ~_is_integer(raw["processed"], text), "bad_counter")
    )


def decode(deliveries: DataFrame, details: Sequence[str] = DETAIL_FIELDS) -> DataFrame:
    """Add the payload fields to tagged deliveries, plus a ``reason`` that is null for valid rows.

    The key and the counter are always parsed. ``details`` lists the other fields to parse, since Catalyst
    cannot prune them from a strict parse. A missing text field becomes ``''``, an explicit null stays
    null, and non-string values become their JSON text. A coordinate that is not a JSON number is null.
    """
    parse_expr, fields = _build_parse_columns(frozenset(details))
    # The cast preserves the bytes, so there is no need to keep a second copy of the payload.
    parsed = with_columns_evaluated_once(
        deliveries.withColumn("value", F.col("value").cast("string")),
        _parsed=parse_expr,
    )
    original_value = F.col("value").cast(deliveries.schema["value"].dataType)
    return parsed.withColumns(
        {**fields, "reason": _invalid_reason(), "value": original_value}
    ).drop("_parsed")


def valid_records(decoded: DataFrame) -> DataFrame:
    """Return the valid rows from ``decode`` as records."""
    fields = [name for name in RECORD_FIELDS if name in decoded.columns]
    return decoded.filter(F.isnull("reason")).select(
        "type", "message_id", "publish_ts", *fields
    )


def invalid_deliveries(decoded: DataFrame) -> DataFrame:
    """Return the invalid rows from ``decode``, with their original bytes and the reason."""
    return decoded.filter(F.isnotnull("reason")).select(
        "type", *ENVELOPE.names, "reason"
    )


def parse_deliveries(
    deliveries: DataFrame, details: Sequence[str] = DETAIL_FIELDS
) -> DataFrame:
    """Parse deliveries into records, dropping invalid ones."""
    return valid_records(decode(deliveries, details))


def _encode_json(*fields: str) -> Column:
    """Serialize ``person_id`` (as ``affected_id`` or ``volunteer_id``) and ``fields`` to a JSON object."""
    request, offer = (
        strict_json.to_json_object(F.col("person_id").alias(name), *fields)
        for name in _ID_FIELDS.values()
    )
    encoded = F.when(is_request(), request).otherwise(offer)
    # A number that overflows a double is parsed as infinity, which Spark would serialize as a string.
    has_infinity = any_of(F.abs(name) == float("inf") for name in COORDINATE_FIELDS)
    with_numeric_infinity = F.regexp_replace(
        encoded, f'"({"|".join(COORDINATE_FIELDS)})":"(-?)Infinity"', '"$1":$21e999'
    )
    return F.when(has_infinity, with_numeric_infinity).otherwise(encoded)


def encode_record() -> Column:
    """Encode a full record as a JSON message that round-trips through ``parse_deliveries``."""
    return _encode_json(*RECORD_FIELDS[1:], "type")


def encode_without_counter() -> Column:
    """Encode a record without ``processed`` and ``type``. This is the expensive part, shared by all its retries."""
    return _encode_json(*RECORD_FIELDS[1:-1])


def append_counter_and_type(base_json: Column) -> Column:
    """Append the row's ``processed`` and ``type`` to the JSON from ``encode_without_counter``."""
    json_prefix = F.substring(
        base_json.cast("binary"), 1, F.octet_length(base_json) - 1
    ).cast("string")
    counter = F.col("processed").cast("string")
    return F.concat(
        json_prefix,
        F.lit(',"processed":'),
        counter,
        F.lit(',"type":"'),
        "type",
        F.lit('"}'),
    )
