"""Repair messages with encoding or serialization errors. Missing data is never imputed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidmatch.functions import strict_json
from aidmatch.operators.frames import with_columns_evaluated_once
from aidmatch.operators.messages import decode

_JSON_WHITESPACE = r"[ \t\r\n]*+"


def _unwrap_json(text: Column) -> Column:
    """Unwrap a JSON string or single-element JSON array; return any other ``text`` unchanged."""
    is_json = strict_json.is_single_json_value(text)
    content = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "ARRAY<STRING>")[0]
    element = F.regexp_extract(text, rf"(?s)\A{_JSON_WHITESPACE}\[(.*)\]", 1)
    return (
        F.when(text.rlike(rf'\A{_JSON_WHITESPACE}"') & is_json, content)
        .when(
            text.rlike(rf"\A{_JSON_WHITESPACE}\[")
            & is_json
            & (F.json_array_length(text) == 1),
            element,
        )
        .otherwise(text)
    )


def repair_payloads(quarantined: DataFrame) -> DataFrame:
    """Add ``repaired``: a valid UTF-8 message recovered from a quarantined delivery's ``value``, or null.

    Three repairs are applied once each, in order. Invalid UTF-8 is decoded as ISO-8859-1. A payload wrapped
    in a JSON string or single-element array is unwrapped. A counter that is not an integer literal is reset
    to 0 by appending a new ``processed`` field, which overrides the original.
    """
    text = F.coalesce(
        strict_json.decode_utf8(F.col("value")), F.decode("value", "ISO-8859-1")
    )
    transcoded = with_columns_evaluated_once(
        quarantined.select(F.struct("*").alias("_sent"), "type", "value"), _read=text
    )
    decoded = decode(
        with_columns_evaluated_once(
            transcoded.drop("value"), value=_unwrap_json(F.col("_read")).cast("binary")
        ),
        (),
    )
    reset_payload = F.regexp_replace(
        F.col("value").cast("string"), rf"\}}{_JSON_WHITESPACE}\z", ',"processed":0}'
    ).cast("binary")
    repaired = F.when(F.isnull("reason"), F.col("value")).when(
        F.col("reason") == "bad_counter", reset_payload
    )
    return decoded.select("_sent.*", repaired.alias("repaired"))
