"""Test payload repair against a reference built on Python's JSON parser. The corrupted payloads are synthetic."""

import json

from aidmatch.plans.live import recover_quarantined
from aidmatch.schemas import REQUEST
from tests import by_hand
from tests.build import (
    DEFAULT_KEY,
    time_at,
    make_delivery,
    to_naive_utc,
    read_deliveries,
    write_tables,
)
from tests.compare import assert_rows_equal

FIELDS = ("name", "phone", "message", "necessity", "city", "disponibility", "processed")
VALID_PAYLOAD = json.dumps(
    DEFAULT_KEY | {"name": "Begoña", "extra": {"processed": "]"}}, ensure_ascii=False
)
BAD_COUNTER_PAYLOAD = json.dumps(
    DEFAULT_KEY | {"processed": "3", "name": "Iñaki"}, ensure_ascii=False
)

# Maps each payload to whether it is recoverable.
PAYLOADS = {
    VALID_PAYLOAD.encode("latin-1"): True,
    json.dumps(VALID_PAYLOAD).encode(): True,
    f" [\n{VALID_PAYLOAD} ] ".encode(): True,
    f"{BAD_COUNTER_PAYLOAD}\n".encode(): True,
    json.dumps(DEFAULT_KEY | {"processed": None}).encode(): True,
    json.dumps(DEFAULT_KEY | {"processed": 2.0}).encode(): True,
    json.dumps(BAD_COUNTER_PAYLOAD, ensure_ascii=False).encode("latin-1"): True,
    json.dumps([VALID_PAYLOAD]).encode(): False,
    json.dumps(json.dumps(VALID_PAYLOAD)).encode(): False,
    f"[[{VALID_PAYLOAD}]]".encode(): False,
    f"[{VALID_PAYLOAD}, {VALID_PAYLOAD}]".encode(): False,
    f"[{VALID_PAYLOAD}] x".encode(): False,
    f'{json.dumps(VALID_PAYLOAD)}, "x"'.encode(): False,
    VALID_PAYLOAD[:-1].encode(): False,
    VALID_PAYLOAD.replace('"', "'").encode(): False,
    b'{"city": "c", "processed": null}': False,
    b"[]": False,
    b'""': False,
    b"": False,
    None: False,
}


def repair_payload_reference(value: bytes | None) -> bytes | None:
    if by_hand.classify_payload(value)[0] == "bad_utf8":
        value = value.decode("latin-1").encode()
    if by_hand.classify_payload(value)[0] == "not_object":
        match json.loads(value):
            case str(text):
                value = text.encode()
            case [element]:
                value = json.dumps(element).encode()
    reason, payload = by_hand.classify_payload(value)
    return (
        json.dumps(payload | {"processed": 0}).encode()
        if reason == "bad_counter"
        else value
    )


def compute_reference_recoveries(data_dir: str) -> list[tuple]:
    expected_rows = []
    for row in read_deliveries(data_dir):
        if reason := by_hand.classify_payload(row["value"])[0]:
            (record,) = by_hand.parse_records(
                [row | {"value": repair_payload_reference(row["value"])}]
            ) or [{}]
            metadata = row["type"], row["message_id"], to_naive_utc(row["publish_ts"])
            expected_rows.append(
                (*metadata, reason, bool(record), *map(record.get, FIELDS))
            )
    return expected_rows


def test_repairs_only_recoverable_serialization_errors(spark, tmp_path):
    deliveries = [
        make_delivery(REQUEST, message_id, time_at(), value)
        for message_id, value in enumerate(PAYLOADS)
    ]
    data_dir = write_tables(tmp_path, request_messages=deliveries, offer_messages=[])
    result_df = recover_quarantined(spark, data_dir)
    assert_rows_equal(
        result_df.select("message_id", "recovered"), enumerate(PAYLOADS.values())
    )
    assert_rows_equal(result_df, compute_reference_recoveries(data_dir))


def test_recovery_reports_every_quarantined_message(spark, data_dir):
    assert_rows_equal(
        recover_quarantined(spark, data_dir), compute_reference_recoveries(data_dir)
    )
