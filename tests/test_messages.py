"""Test the message parser against Python's JSON parser. All payloads, including corrupt ones, are synthetic."""

import json
import random
from collections import Counter

import pytest

from aidmatch.operators import messages
from aidmatch.reports.topics import field_profile
from aidmatch.schemas import OFFER, REQUEST
from tests import by_hand
from tests.build import time_at, make_deliveries_df, make_delivery
from tests.compare import assert_rows_equal, collect_rows

KEY_FIELDS_JSON = '"city": "c", "necessity": "n", "disponibility": "d"'


def with_key(fields: str) -> str:
    return f"{{{KEY_FIELDS_JSON}, {fields}}}"


PAYLOADS_BY_REASON = {
    "empty": [None, b""],
    "bad_utf8": [b"\xff", b'{"city": "\xc3"}', b'"\xed\xa0\x80"', b'"\xc0\xaf"'],
    "bad_json": [
        " ",
        "{",
        "}",
        ":}",
        "{bad",
        "17 18",
        "truex",
        "{'city': 'c', 'necessity': 'n', 'disponibility': 'd'}",
        f"\ufeff{{{KEY_FIELDS_JSON}}}",
        f"\f{{{KEY_FIELDS_JSON}}}",
        f"{{{KEY_FIELDS_JSON},}}",
        f"{{,{KEY_FIELDS_JSON}}}",
        f"{{{KEY_FIELDS_JSON}",
        *(
            f"{{{KEY_FIELDS_JSON}}}{trailing}"
            for trailing in (
                " x",
                "}",
                "]",
                "]}",
                ",",
                ", 1",
                ', "a": {}',
                "{}",
                "\0",
                "//",
            )
        ),
        *map(
            with_key,
            (
                '"a": NaN',
                '"a": -Infinity',
                '"a": 01',
                '"a": .5',
                '"a": 1.',
                '"a": +1',
                '"a": [1,]',
            ),
        ),
        *map(
            with_key,
            (
                '"name": "a\tb"',
                '"name": "a\t, "b": 1',
                '"other": "a\nb"',
                '"name": "\\x"',
                '"a": "\\u12"',
            ),
        ),
    ],
    "not_object": [
        "null",
        "17",
        "true",
        '"{}"',
        "[]",
        f"[{{{KEY_FIELDS_JSON}}}]",
        ' "a:}" ',
    ],
    "missing_key": [
        "{}",
        " { } ",
        '{"city": "c", "necessity": "n"}',
        '{"City": "c", "necessity": "n", "disponibility": "d"}',
        '{"city": null, "city": null, "necessity": null}',
        '{"processed": null}',
        f'{{"data": {{{KEY_FIELDS_JSON}}}}}',
    ],
    "bad_counter": [
        with_key(f'"processed": {counter}')
        for counter in (
            "null",
            '"2"',
            "1.5",
            "1.0",
            "1e0",
            "1e30",
            "true",
            "[1]",
            '{"a": 1, "a": 2}',
            '1, "processed": "x"',
        )
    ],
    None: [
        f"{{{KEY_FIELDS_JSON}}}",
        f" \r\n\t{{{KEY_FIELDS_JSON}}}\n ",
        '{"city": null, "necessity": null, "disponibility": null}',
        '{"\\u0063ity": 46001, "necessity": " N ", "disponibility": ""}',
        *map(
            with_key,
            (
                '"type": "volunteer"',
                '"name": null',
                '"name": "}{"',
                '"_corrupt_record": "x"',
                '"": 1',
            ),
        ),
        with_key(
            '"name": "first", "name": null, "phone": null, "phone": "last", "city": "other"'
        ),
        with_key(
            '"name": true, "phone": 34600000001, "category": 1.5, "message": {"b": [1, "é"], "a": null}'
        ),
        with_key(
            '"name": "\\ud83c\\udf0a \\"\\\\ \\u0000 \U0001f30a", "relay": {"city": "x", "processed": "y"}'
        ),
        with_key('"affected_id": "a", "volunteer_id": null, "Name": "ignored"'),
        with_key('"latitude": "39.5", "longitude": true'),
        with_key('"latitude": 40, "longitude": -1.25e-7, "processed": -3'),
        with_key(
            '"latitude": 0.1234567890123456789, "longitude": 1, "longitude": "lost"'
        ),
        with_key('"latitude": {"a": 1, "a": 2}, "longitude": [1], "name": "after"'),
        with_key('"processed": "x", "processed": 9'),
        with_key(f'"message": "{"agua \\\\" * 20_000}"'),
    ],
}
CASES = [
    (reason, value.encode() if isinstance(value, str) else value)
    for reason, values in PAYLOADS_BY_REASON.items()
    for value in values
]


def generate_mutated_payloads(count: int) -> list[bytes]:
    """Generate fuzzed payloads by deleting a few bytes or inserting or substituting JSON syntax characters."""
    rng = random.Random(1)
    valid_payload = with_key(
        '"name": "añil", "latitude": 39.5, "extra": [1, {"a": null}], "processed": 2'
    ).encode()
    mutated_payloads = []
    for _ in range(count):
        payload = bytearray(
            rng.choice([valid_payload, valid_payload.replace(b'{"a": null}', b"2")])
        )
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(payload) + 1)
            payload[position : position + rng.randint(0, 2)] = rng.choices(
                b'{}[]",:\\ 1.-\n', k=rng.randint(0, 2)
            )
        mutated_payloads.append(bytes(payload))
    return mutated_payloads


@pytest.fixture(scope="module")
def mixed() -> list[dict]:
    values = [value for _, value in CASES] * 2 + generate_mutated_payloads(4000)
    return [
        make_delivery(REQUEST if n < len(CASES) else OFFER, n, time_at(), value)
        for n, value in enumerate(values)
    ]


@pytest.mark.parametrize("details", [(), messages.DETAIL_FIELDS])
def test_decode_assigns_expected_rejection_reasons(spark, details):
    rows = [
        make_delivery(REQUEST, n, time_at(), value)
        for n, (_, value) in enumerate(CASES)
    ]
    reason_by_id = dict(
        messages.decode(make_deliveries_df(spark, rows), details)
        .select("message_id", "reason")
        .collect()
    )
    assert [
        (value, reason_by_id[n])
        for n, (reason, value) in enumerate(CASES)
        if reason_by_id[n] != reason
    ] == []


def test_malformed_message_classification_matches_python_reference(spark, mixed):
    reason_by_id = dict(
        messages.decode(make_deliveries_df(spark, mixed))
        .select("message_id", "reason")
        .collect()
    )
    assert [
        row["value"]
        for row in mixed
        if reason_by_id[row["message_id"]] != by_hand.classify_payload(row["value"])[0]
    ] == []


def test_parsed_fields_match_python_reference(spark, mixed):
    columns = ["message_id", *messages.RECORD_FIELDS]
    expected = [
        tuple(record[name] for name in columns)
        for record in by_hand.parse_records(mixed)
    ]
    assert_rows_equal(
        messages.parse_deliveries(make_deliveries_df(spark, mixed)).select(columns),
        expected,
    )


def test_coordinates_accept_only_json_numbers_and_keep_parsed_sign_of_zero(spark):
    expected_by_literal = {
        '"NaN"': "None",
        '"Infinity"': "None",
        '""': "None",
        "null": "None",
        "-0.0": "0.0",
        "-0e0": "-0.0",
    }
    rows = [
        make_delivery(
            REQUEST, n, time_at(), with_key(f'"latitude": {literal}').encode()
        )
        for n, literal in enumerate(expected_by_literal)
    ]
    parsed_rows = (
        messages.parse_deliveries(make_deliveries_df(spark, rows))
        .orderBy("message_id")
        .collect()
    )
    assert [str(row.latitude) for row in parsed_rows] == list(
        expected_by_literal.values()
    )


def test_validation_is_pruned_unless_reason_is_selected(spark, tmp_path):
    make_deliveries_df(spark, [make_delivery(REQUEST, 1, time_at())]).write.parquet(
        f"{tmp_path}/deliveries"
    )
    decoded_df = messages.decode(spark.read.parquet(f"{tmp_path}/deliveries"), ())
    for column, expect_validation in (("reason", True), ("city", False)):
        plan = (
            decoded_df.select(column)._jdf.queryExecution().optimizedPlan().toString()
        )
        assert ("ValidateUTF8" in plan) == expect_validation


def test_record_serialization_round_trips(spark, mixed):
    records_df = messages.parse_deliveries(make_deliveries_df(spark, mixed))
    encoded_df = records_df.select(
        "type",
        "message_id",
        "publish_ts",
        messages.encode_record().cast("binary").alias("value"),
    )
    assert_rows_equal(messages.parse_deliveries(encoded_df), collect_rows(records_df))


def test_counter_beyond_64_bits_saturates(spark):
    rows = [
        make_delivery(REQUEST, n, time_at(), processed=counter)
        for n, counter in enumerate((2**63 - 1, 10**25, -(10**50)))
    ]
    counters_df = messages.parse_deliveries(make_deliveries_df(spark, rows)).select(
        "message_id", "processed", messages.incremented_counter()
    )
    assert_rows_equal(
        counters_df,
        [
            (0, 2**63 - 1, 2**63 - 1),
            (1, 2**63 - 1, 2**63 - 1),
            (2, 1 - 2**63, 2 - 2**63),
        ],
    )


def test_field_profile_types_match_python_reference(spark, mixed):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    expected = Counter(
        (row["type"], field, json_types.get(type(value), "null"))
        for row in mixed
        for field, value in (by_hand.classify_payload(row["value"])[1] or {}).items()
    )
    profile_df = field_profile(make_deliveries_df(spark, mixed)).drop(
        "first_ts", "last_ts"
    )
    assert_rows_equal(
        profile_df, [(*group, count) for group, count in expected.items()]
    )


def test_serialization_includes_null_fields(spark):
    record_df = messages.parse_deliveries(
        make_deliveries_df(spark, [make_delivery(OFFER, 1, time_at(), message=None)])
    )
    output_fields = json.loads(record_df.select(messages.encode_record()).first()[0])
    assert (
        output_fields["message"] is None
        and output_fields["volunteer_id"] == ""
        and "affected_id" not in output_fields
    )


def test_coordinate_overflowing_double_is_serialized_as_json_number(spark):
    payload = with_key(
        '"latitude": 1e400, "longitude": -1e400, "name": "\\"latitude\\":\\"Infinity\\""'
    )
    record_df = messages.parse_deliveries(
        make_deliveries_df(
            spark, [make_delivery(REQUEST, 1, time_at(), payload.encode())]
        )
    )
    output_fields = json.loads(
        record_df.select(messages.encode_record()).first()[0], parse_constant=str
    )
    assert json.loads(payload).items() <= output_fields.items()
