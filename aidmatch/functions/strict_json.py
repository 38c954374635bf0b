"""Strict JSON parsing on top of Spark's lenient parser, using only JVM-native expressions."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_STRING_LITERAL_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'


def decode_utf8(value: Column) -> Column:
    """Decode bytes to a string, or return null if they are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def to_json_object(*fields: Column | str) -> Column:
    """Serialize the fields as a JSON object, including null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def starts_with_open_brace(text: Column) -> Column:
    """Return true if the first token of ``text`` is an opening brace."""
    return text.startswith("{") | text.rlike(r"\A[ \t\r\n]++\{")


def parse_json_object(
    text: Column, fields: Mapping[str, str], defaults: Mapping[str, object]
) -> Column:
    """Parse the top-level ``fields`` (name to SQL type) of a non-empty JSON object into a struct.

    The parser keeps the last value of a duplicate key, so ``defaults`` are prepended to the object's
    fields. A default applies only when its field is missing; an explicit null stays null.
    """
    schema = ", ".join(
        f"`{name}` {sql_type}"
        for name, sql_type in {**fields, _CORRUPT_RECORD_COLUMN: "STRING"}.items()
    )
    if defaults:
        defaults_prefix = (
            json.dumps(defaults, separators=(",", ":")).removesuffix("}") + ","
        )
        body_start = F.octet_length(F.substring_index(text, "{", 1)) + 2
        body = F.substring(text.cast("binary"), body_start, F.octet_length(text)).cast(
            "string"
        )
        text = F.when(
            starts_with_open_brace(text), F.concat(F.lit(defaults_prefix), body)
        )
    return F.from_json(text, schema, _PARSER_OPTIONS)


def is_parsed_without_error(parsed: Column) -> Column:
    """Return true if ``parse_json_object`` succeeded. Content after the closing brace is not checked."""
    return parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()


def is_single_json_value(text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON value, or null if parsing it as an object is a sufficient check.

    Null is the common case: if the only closing brace is the last character, there can be no trailing
    content. Any other input is parsed once as an array element and once as a field value, because no
    trailing content is valid in both contexts.
    """

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        wrapped = F.concat(F.lit(prefix), text, F.lit(suffix))
        return F.from_json(
            wrapped, f"{_CORRUPT_RECORD_COLUMN} STRING", _PARSER_OPTIONS
        )[_CORRUPT_RECORD_COLUMN].isNull()

    without_last_byte = F.substring(
        text.cast("binary"), 1, F.octet_length(text) - 1
    ).cast("string")
    is_flat_object = (
        text.contains(":") & text.endswith("}") & ~without_last_byte.contains("}")
    )
    return F.when(
        ~is_flat_object,
        parses_when_wrapped('{"v":[', "]}") & parses_when_wrapped('{"v":', "}"),
    )


def has_fields(text: Column, names: Sequence[str]) -> Column:
    """Return true if a JSON object has all the given top-level keys, even if their values are null."""
    return F.size(
        F.array_intersect(F.json_object_keys(text), F.lit(list(names)))
    ) == len(names)


def parse_tagged_fields(text: Column) -> Column:
    """Parse an object's top-level fields into a string map for ``infer_field_types``; null if parsing fails.

    ``"12"`` and ``12`` are identical once read as strings, so each string literal is first tagged with an ``s`` prefix.
    """
    return F.from_json(
        F.regexp_replace(text, _STRING_LITERAL_PATTERN, '"s$1"'),
        "MAP<STRING, STRING>",
        _PARSER_OPTIONS,
    )


def infer_field_types(tagged_fields: Column) -> Column:
    """Return an array with the name (``field``) and JSON type (``kind``) of each ``parse_tagged_fields`` entry."""

    def infer_entry_type(entry: Column) -> Column:
        value = entry["value"]
        json_type = (
            F.when(value.isNull(), "null")
            .when(value.startswith("s"), "string")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .otherwise("number")
        )
        return F.struct(
            F.substr(entry["key"], F.lit(2)).alias("field"), json_type.alias("kind")
        )

    keys = F.map_keys(tagged_fields)
    entries = F.map_entries(tagged_fields)
    last_entry_per_key = F.filter(
        entries,
        lambda entry, i: ~F.array_contains(
            F.slice(keys, i + 2, F.size(keys)), entry["key"]
        ),
    )
    return F.transform(
        F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
            last_entry_per_key
        ),
        infer_entry_type,
    )
