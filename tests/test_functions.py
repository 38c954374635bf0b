import sys
import unicodedata
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from aidmatch.functions import clock, phones, text


def evaluate_column_function(spark, function, values, data_type="string") -> list:
    df = spark.createDataFrame(
        list(enumerate(values)), f"position INT, given {data_type}"
    )
    return [
        row[1]
        for row in sorted(df.select("position", function(F.col("given"))).collect())
    ]


def assert_function_outputs(spark, function, cases: dict, data_type="string") -> None:
    assert (
        dict(
            zip(
                cases,
                evaluate_column_function(spark, function, cases, data_type),
                strict=True,
            )
        )
        == cases
    )


def test_strip_matches_python_strip(spark):
    padded = [f"{chr(code)}a{chr(code)}b{chr(code) * 2}" for code in range(0x3100)] + [
        "\ufeffa",
        " " * 200_000 + "a" + " " * 200_000 + "b",
    ]
    assert evaluate_column_function(spark, text.strip, padded) == [
        value.strip() for value in padded
    ]


def test_clean_message_maps_empty_to_null_and_whitespace_to_empty(spark):
    assert_function_outputs(
        spark, text.clean_message, {None: None, "": None, "  ": "", "\thola\n": "hola"}
    )


def test_fold_accents_changes_only_letters_with_ascii_base(spark):
    unchanged = ["Łucja Øre Straße", "Зоя й", "e\u0301", "\N{KELVIN SIGN} ≠ 🌊", None]
    assert_function_outputs(
        spark,
        text.fold_accents,
        {"Íñigo Argüelles": "Inigo Arguelles", "Nguyễn Š": "Nguyen S"}
        | {name: name for name in unchanged},
    )


def test_no_character_outside_bmp_decomposes_to_ascii():
    assert not any(
        unicodedata.normalize("NFD", chr(code))[0].isascii()
        for code in range(0x10000, sys.maxunicode + 1)
    )


def test_words_ignore_case_accents_and_punctuation(spark):
    assert_function_outputs(
        spark,
        text.words,
        {
            "¡PAÑALES, pañales y 2 más!": ["panales", "panales", "y", "2", "mas"],
            "…": [],
        },
    )


def test_ids_are_zero_padded_without_truncation(spark):
    cases = {42: "affected_00042", 1234567: "affected_1234567", None: None}
    assert_function_outputs(
        spark, lambda number: text.format_person_id("affected", number), cases, "bigint"
    )


def test_national_number_extracts_last_nine_ascii_digits(spark):
    valid_cases = dict.fromkeys(
        ["+34-612345678", "0034 612 345 678", " 612345678\n"], "612345678"
    )
    assert_function_outputs(
        spark,
        phones.national_number,
        valid_cases | dict.fromkeys(["61234567", "٦١٢٣٤٥٦٧٨", "", None]),
    )


def test_formats_timestamps_in_utc_without_fractional_seconds(spark):
    cases = {
        datetime(2025, 3, 9, 2, 30, 59, 999999, UTC): "2025-03-09T02:30:59Z",
        datetime(2025, 3, 30, tzinfo=UTC): "2025-03-30T00:00:00Z",
        datetime(1969, 12, 31, 23, 59, 59, 500000, UTC): "1969-12-31T23:59:59Z",
    }
    assert_function_outputs(spark, clock.format_timestamp, cases, "timestamp")


def test_parses_only_valid_wire_format_timestamps(spark):
    invalid_timestamps = [
        "2025-02-29T10:00:00Z",
        "2025-02-03T24:00:00Z",
        "2025-02-03 10:00:00Z",
        "0000-01-01T00:00:00Z",
        "",
        None,
    ]
    assert_function_outputs(
        spark,
        clock.readable_day,
        {"2024-02-29T23:59:59Z": date(2024, 2, 29)} | dict.fromkeys(invalid_timestamps),
    )
