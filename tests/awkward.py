"""A small dataset dominated by edge cases: nulls, ties, duplicates, polar coordinates, NaN and malformed messages.

All of it is synthetic test data, including the deliberately corrupted payloads.
"""

import json
import math
import random
from datetime import timedelta

from aidmatch.schemas import NEED_LABELS, OFFER, REQUEST
from tests.build import time_at

CITIES = [
    ("ribera", "Ribera", 39.40, -0.40),
    ("gemela", "Gemela", 39.40, -0.40),
    ("huerta", "Huerta", 39.45, -0.35),
    ("huerta vieja", "Huerta", 39.50, -0.20),
    ("álamo", "ribera", 39.30, 0.001),
    ("lejana", None, 42.00, 2.00),
    ("levante", "Levante", -16.50, 179.99),
    ("poniente", "Poniente", -16.50, -179.95),
    ("polar", "", 89.99, 10.0),
    ("ecuador", None, 0.0, 0.3),
    ("origen", "Origen", 0.0, 0.0),
    ("a medias", "A medias", 39.0, None),
    ("borrosa", None, math.nan, math.inf),
    ("fuera", None, 95.0, 1.0),
    ("ｚ", None, 39.55, -0.45),
    ("\U0001f30a", None, 39.55, -0.45),
]
NEED_LABEL_ROWS = [
    ("Palas", "Limpieza", "shovels", "cleaning", "palas"),
    ("Escobas", "Limpieza", "brooms", "cleaning", "escobas"),
    ("Botas", "Botas", "boots", "boots", "botas"),
]
CITY_NAMES = (
    ["ribera"] * 8
    + ["Ribera", "Huerta", "perdida", "", None]
    + [city[0] for city in CITIES]
)
NEEDS = ["palas"] * 5 + ["shovels", "botas", "botas", "PALAS", "", None]
SLOTS = ["morning"] * 6 + ["manana", "afternoon", None]
NAMES = [
    "Ana",
    "ana ",
    "Anna",
    "Ane",
    "A",
    "B",
    "Íñigo",
    "Iñigo",
    "I\u0301ñigo",
    "Łucja Nguyễn",
    "Зоя",
    "Ana🌊",
    "\u3000Ana\t",
]
BLANK_VALUES = ["", " ", "\x1c\xa0\n", None]
PHONES = [f"+34-6000000{n:02}" for n in range(40)]
EDGE_CASE_PHONES = [
    "+34 600000001",
    "0034 600 000 002",
    "600000003 ",
    "+34 ",
    "+34",
    "٦٠٠٠٠٠٠٠١",
    "%",
    "' OR '1'='1",
]
MESSAGES = [
    "Hace falta una pala.",
    "HACE FALTA UNA PALA.",
    'Botas "altas" 2\\B\ngracias 🙏',
    "\thola\n",
    "¡¿?!",
    "agua " * 3000,
]
TIMESTAMPS = ["2025-02-03T10:00:00Z"] * 8 + [
    "2025-02-04T23:59:59Z",
    "2024-02-29T00:00:00Z",
    "1970-01-01T00:00:00Z",
    "1582-10-10T00:00:00Z",
    "0001-01-01T00:00:00Z",
    "2025-02-30T10:00:00Z",
    "2025-02-03T24:00:00Z",
    "2025-02-03T10:00:60Z",
    "2025-02-03T10:00:00Z\n",
    "2025-2-3T10:00:00Z",
    "03/02/2025 10:00",
    "",
    None,
]
EDGE_CASE_COORDINATES = [
    (None, None),
    (39.4, None),
    (None, -0.4),
    (math.nan, -0.4),
    (39.4, math.nan),
    (0.0, -0.0),
    (-0.1, 0.1),
    (-0.4, 39.4),
    (90.0, 180.0),
    (-90.0, -180.0),
    (85.0, -180.0),
    (-16.5, -179.999),
    (91.0, 0.0),
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"\xff{}",
    b"{bad",
    b"{'city': 1}",
    b"[1]",
    b"null",
    b"{}",
    b'{"city": "x"} x',
    b'{"City": "ribera"}',
]


def tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def make_timestamp():
        """Return a random timestamp in the hour around a midnight, biased toward ties and minute boundaries."""
        minute = choice([0, 0, 0, 1, 2, 5, 6, 13, 15]) * 1440 + rng.randrange(
            1410, 1470
        )
        return time_at(minute, choice([0, 0, 30, 59.999999, rng.uniform(0, 60)]))

    def make_phone():
        return choice(
            choice([PHONES, PHONES, PHONES[:1], EDGE_CASE_PHONES + BLANK_VALUES])
        )

    def make_person() -> dict:
        return {
            "name": choice(NAMES + BLANK_VALUES),
            "category": choice(["limpieza", None]),
            "message": choice(MESSAGES + BLANK_VALUES),
        }

    def make_match_key(cities=CITY_NAMES) -> dict:
        return {
            "city": choice(cities),
            "necessity": choice(NEEDS),
            "disponibility": choice(SLOTS),
        }

    def make_coordinates() -> dict:
        *_, latitude, longitude = choice(CITIES[:6])
        jittered = (
            latitude + rng.uniform(-0.01, 0.01),
            longitude + rng.uniform(-0.01, 0.01),
        )
        return dict(
            zip(
                ("affected_latitude", "affected_longitude"),
                choice([jittered, jittered, choice(EDGE_CASE_COORDINATES)]),
                strict=True,
            )
        )

    def add_duplicates_and_shuffle(rows: list[dict]) -> list[dict]:
        rows += rng.choices(rows, k=len(rows) // 10)
        return rng.sample(rows, len(rows))

    def make_topic_messages(side: str, count: int) -> list[dict]:
        rows = []
        for message_id in range(count):
            optional_fields = make_person() | {
                f"{side}_id": f"{side}_{message_id}",
                "type": choice([REQUEST, OFFER]),
                "phone": choice([make_phone(), make_phone(), 600000001]),
                "timestamp": choice(TIMESTAMPS),
                "latitude": choice([39.25, 1e-5, 40, "39.25", None]),
                "longitude": choice([-0.5, None]),
                "processed": choice(
                    [0] * 12 + [-70, -3, 1, 3, 5, 6, 7, 9, None, "2", 1.0]
                ),
                "relay": {"city": "central", "processed": 42},
            }
            payload = make_match_key(CITY_NAMES[:13]) | {
                name: value
                for name, value in optional_fields.items()
                if rng.random() < 0.8
            }
            value = (
                choice(MALFORMED_PAYLOADS)
                if rng.random() < 0.06
                else json.dumps(payload, indent=choice([None, None, 1])).encode()
            )
            publish_ts = make_timestamp()
            delay = timedelta(
                seconds=choice([0, 0, 1, 30, 60, 700, 90_000, -2]),
                microseconds=choice([0, message_id + 1]),
            )
            rows.append(
                {
                    "message_id": message_id,
                    "publish_ts": publish_ts,
                    "received_ts": publish_ts + delay,
                    "value": value,
                }
            )
        for original in rng.sample(rows, count // 10):
            overrides = choice(
                [
                    {},
                    {},
                    {"value": choice(rows)["value"]},
                    {"publish_ts": make_timestamp()},
                ]
            )
            rows.append(
                original
                | overrides
                | {
                    "received_ts": original["received_ts"]
                    + timedelta(hours=choice([-1, 1]))
                }
            )
        return add_duplicates_and_shuffle(rows)

    def make_feed_rows(id_column: str, side: str, count: int) -> list[dict]:
        offsets = [0.004, -0.0001, 0.0, 0.002, None, math.nan, math.inf]
        return [
            make_person()
            | make_match_key()
            | {
                id_column: row_id,
                f"{side}_no": choice([rng.randrange(150)] * 8 + [None, 1234567]),
                "created_ts": make_timestamp(),
                "phone_number": choice(
                    [600000000 + rng.randrange(900)] * 6 + [900900900, None]
                ),
                "lat_offset": choice(offsets),
                "lon_offset": choice(offsets),
            }
            for row_id in range(count)
        ]

    def make_registration(registration_id: int) -> dict:
        necessity, category = choice(
            [NEED_LABEL_ROWS[0][:2]] * 8
            + [NEED_LABEL_ROWS[2][:2], ("Palas", "Botas"), ("palas", None)]
        )
        return make_person() | {
            "registration_id": registration_id,
            "submitted_ts": make_timestamp(),
            "user_type": choice(["Afectado", "Voluntario"] * 8 + ["afectado", None]),
            "phone": make_phone(),
            "category": category,
            "necessity": necessity,
            "city": choice(["Ribera"] * 8 + ["Huerta", "huerta", "", None]),
            "disponibility": choice(
                ["manana"] * 6 + ["MANANA", "Tarde", "mañana", None]
            ),
        }

    def make_matched_row() -> dict:
        contact_fields = {
            f"{side}_{field}": value
            for side in (REQUEST, OFFER)
            for field, value in (
                ("name", choice(NAMES + BLANK_VALUES)),
                ("phone", make_phone()),
            )
        }
        return (
            {name: value or "" for name, value in make_match_key().items()}
            | contact_fields
            | make_coordinates()
        )

    def make_unmatched_row() -> dict:
        record_type = choice([REQUEST] * 6 + [OFFER] * 5 + ["Affected", ""])
        fields = {
            "type": record_type,
            "timestamp": choice(TIMESTAMPS),
            "phone": choice(
                [make_phone(), make_phone(), "+34-7" + str(rng.randrange(20))]
            ),
        }
        return (
            make_person()
            | make_match_key()
            | make_coordinates()
            | fields
            | {"processed": choice([7, 7, 7, 10, 3, None])}
        )

    return {
        "cities": [
            dict(
                zip(("city", "form_label", "latitude", "longitude"), city, strict=True)
            )
            for city in CITIES
        ],
        "need_labels": [
            dict(zip(NEED_LABELS.names, row, strict=True)) for row in NEED_LABEL_ROWS
        ],
        "request_messages": make_topic_messages(REQUEST, 700),
        "offer_messages": make_topic_messages(OFFER, 350),
        "registrations": [
            make_registration(registration_id) for registration_id in range(400)
        ],
        "feed_requests": make_feed_rows("request_id", REQUEST, 300),
        "feed_offers": make_feed_rows("offer_id", OFFER, 200),
        "matched_history": add_duplicates_and_shuffle(
            [make_matched_row() for _ in range(120)]
        ),
        "unmatched_history": add_duplicates_and_shuffle(
            [make_unmatched_row() for _ in range(500)]
        ),
        "phone_searches": [
            {
                "search_id": search_id,
                "searched_ts": make_timestamp(),
                "phone": make_phone(),
            }
            for search_id in range(200)
        ],
    }
