"""Test queries against hand-calculated results for a few minutes of synthetic traffic."""

import pytest

from aidmatch.plans.catalog import QUERIES
from aidmatch.schemas import OFFER, REQUEST
from tests.ahead import run_cases
from tests.build import DEFAULT_KEY, time_at, make_delivery, to_naive_utc, write_tables
from tests.compare import assert_rows_equal, collect_rows

MORNING, AFTERNOON, NIGHT = (
    ("ribera", "palas", slot) for slot in ("morning", "afternoon", "night")
)
FORM_KEY = ("Ribera", "shovels", "manana")
M0, M1, M2, M3 = (to_naive_utc(time_at(minute)) for minute in range(4))

REQUESTS = [
    make_delivery(
        REQUEST, 1, time_at(0), name="Ana", phone="1", latitude=39.0, longitude=-0.5
    ),
    make_delivery(REQUEST, 2, time_at(0, 59.999999), name="Bea", phone=None),
    make_delivery(REQUEST, 3, time_at(1), processed=5),
    make_delivery(REQUEST, 4, time_at(1, 10), name="Eva", processed=6),
    make_delivery(
        REQUEST,
        5,
        time_at(2),
        city="Ribera",
        necessity="shovels",
        disponibility="manana",
    ),
    make_delivery(REQUEST, 6, time_at(0, 10), disponibility="night")
    | {"received_ts": time_at(12)},
]
OFFERS = [
    make_delivery(OFFER, 1, time_at(0, 30), name="Oto", phone="9"),
    make_delivery(
        OFFER, 2, time_at(1, 20), name="Pau", disponibility="afternoon", processed=7
    ),
    make_delivery(OFFER, 3, time_at(3)),
]

VALID_FORM = {
    "submitted_ts": time_at(),
    "user_type": "Afectado",
    "name": "Ana",
    "phone": "+34 600000000",
    "category": "Limpieza",
    "necessity": "Palas",
    "city": "Ribera",
    "disponibility": "manana",
}
FORM_CASES = [
    ({}, None),
    ({"name": None}, "blank_name"),
    ({"name": "\t \x1c", "phone": ""}, "blank_name"),
    ({"phone": " ", "user_type": "x"}, "blank_phone"),
    ({"phone": "+34 ", "user_type": "x"}, "default_phone"),
    ({"phone": "+34"}, None),
    ({"phone": "+34  "}, None),
    ({"user_type": "afectado", "necessity": "x"}, "bad_role"),
    ({"user_type": "Voluntario", "disponibility": "TARDE"}, None),
    ({"category": "Botas", "city": "x"}, "bad_need"),
    ({"city": "ribera", "disponibility": "x"}, "bad_city"),
    ({"disponibility": "mañana"}, "bad_slot"),
    ({"disponibility": None}, "bad_slot"),
]

EXPIRED_REQUEST = DEFAULT_KEY | {"type": REQUEST, "processed": 7}
MATCHED_PAIR = DEFAULT_KEY | {
    "affected_name": "Ana",
    "affected_phone": "1",
    "volunteer_name": "Oto",
    "volunteer_phone": "9",
}
TABLES = {
    "request_messages": REQUESTS,
    "offer_messages": OFFERS,
    "registrations": [
        VALID_FORM | overrides | {"registration_id": n}
        for n, (overrides, _) in enumerate(FORM_CASES)
    ],
    "cities": [
        {"city": "ribera", "form_label": "Ribera", "latitude": 39.5, "longitude": -0.4}
    ],
    "need_labels": [
        {
            "category_label": category,
            "necessity_label": label,
            "necessity_code": code,
            "feed_necessity": label.lower(),
        }
        for category, label, code in (
            ("Limpieza", "Palas", "shovels"),
            ("Botas", "Botas", "boots"),
        )
    ],
    "unmatched_history": [
        *[
            EXPIRED_REQUEST
            | {"phone": "1", "affected_latitude": 39.0, "affected_longitude": -0.5}
        ]
        * 2,
        EXPIRED_REQUEST
        | {
            "phone": "",
            "city": "atlantis",
            "affected_latitude": 0,
            "affected_longitude": 0,
            "processed": 6,
        },
        EXPIRED_REQUEST | {"phone": "3", "city": "Ribera"},
        EXPIRED_REQUEST | {"phone": "4", "city": "atlantis", "affected_latitude": 1.0},
        EXPIRED_REQUEST
        | {"phone": "5", "city": "", "type": "other", "processed": None},
    ],
    "matched_history": [
        MATCHED_PAIR,
        MATCHED_PAIR | {"volunteer_phone": "1", "volunteer_name": ""},
        MATCHED_PAIR
        | {
            "necessity": "",
            "affected_phone": None,
            "affected_latitude": 0.1,
            "affected_longitude": -0.1,
        },
    ],
}

EXPECTED = {
    "validate_registrations": [
        (n, reason is None, reason) for n, (_, reason) in enumerate(FORM_CASES)
    ],
    "window_cogroup": [
        (M0, *MORNING, (1, 2), (1,)),
        (M0, *NIGHT, (6,), ()),
        (M1, *MORNING, (3, 4), ()),
        (M1, *AFTERNOON, (), (2,)),
        (M2, *FORM_KEY, (5,), ()),
        (M3, *MORNING, (), (3,)),
    ],
    "match_pairs": [
        (M0, *MORNING, "Ana", "1", "Oto", "9", 39.0, -0.5),
        (M0, *MORNING, "Bea", None, "Oto", "9", None, None),
    ],
    "partnerless_records": [
        (REQUEST, 3, M1, *MORNING, 6, "retry"),
        (REQUEST, 4, M1, *MORNING, 7, "expire"),
        (REQUEST, 5, M2, *FORM_KEY, 1, "retry"),
        (REQUEST, 6, M0, *NIGHT, 1, "retry"),
        (OFFER, 2, M1, *AFTERNOON, 8, "expire"),
        (OFFER, 3, M3, *MORNING, 1, "retry"),
    ],
    "requests_without_offer": [
        (3, M1, *MORNING, 6, "retry"),
        (4, M1, *MORNING, 7, "expire"),
        (5, M2, *FORM_KEY, 1, "retry"),
        (6, M0, *NIGHT, 1, "retry"),
    ],
    "offers_without_request": [
        (2, M1, *AFTERNOON, 8, "expire"),
        (3, M3, *MORNING, 1, "retry"),
    ],
    "filter_retryable": [
        (REQUEST, 3, M1, *MORNING, 6),
        (REQUEST, 5, M2, *FORM_KEY, 1),
        (REQUEST, 6, M0, *NIGHT, 1),
        (OFFER, 3, M3, *MORNING, 1),
    ],
    "filter_exhausted": [(REQUEST, 4, M1, *MORNING, 7), (OFFER, 2, M1, *AFTERNOON, 8)],
    "union_exhausted": [
        (REQUEST, "", "Eva", "", "", "", "palas", "ribera", "morning", 7, None, None),
        (OFFER, "", "Pau", "", "", "", "palas", "ribera", "afternoon", 8, None, None),
    ],
    "match_across_vocabularies": [
        (M0, *MORNING, 1, 1, False),
        (M0, *MORNING, 2, 1, False),
        (M3, *MORNING, 5, 3, True),
    ],
    "watermark_losses": [
        *(
            (REQUEST, delay, 6, dropped_count)
            for delay, dropped_count in ((0, 1), (60, 1), (600, 0), (3600, 0))
        ),
        *((OFFER, delay, 3, 0) for delay in (0, 60, 600, 3600)),
    ],
    "waiting_backlog": [
        (REQUEST, "ribera", M0, 3, M0, 12),
        (REQUEST, "Ribera", M0, 1, M2, 7),
        (OFFER, "ribera", M0, 1, M0, 9),
    ],
    "expiry_reasons": [
        ("ribera", "palas", 3, 2, 1, 0),
        ("Ribera", "shovels", 1, 0, 0, 1),
    ],
    "largest_match_groups": [(1, M0, *MORNING, 2, 1, 2)],
    "retry_policy_sweep": [
        (30, 1, 1, 1, 1, 5, 2),
        (30, 7, 2, 2, 1, 4, 2),
        (30, 15, 4, 4, 2, 2, 1),
        (60, 1, 2, 2, 1, 4, 2),
        (60, 7, 2, 2, 1, 4, 2),
        (60, 15, 4, 4, 2, 2, 1),
        *((300, attempts, 8, 4, 2, 2, 1) for attempts in (1, 7, 15)),
    ],
    "alert_centroid": [(3, 26.0, -1 / 3)],
    "enrich_city_coordinates": [
        (None, "3", "palas", "Ribera", 39.5, -0.4, True),
        (None, "4", "palas", "atlantis", 0.0, 0.0, False),
    ],
    "alert_map_tiles": [
        *(
            (zoom, 16338 >> 15 - zoom, 12523 >> 15 - zoom, 2, 39.0, -0.5)
            for zoom in range(5, 16)
        ),
        *(
            (zoom, 2 ** (zoom - 1), 2 ** (zoom - 1), 1, 0.0, 0.0)
            for zoom in range(5, 16)
        ),
    ],
    "result_table_checks": [
        *(
            ("matched", rule, 3, 1)
            for rule in ("empty_key", "no_phone", "near_origin", "self_pair", "no_name")
        ),
        *(("matched", rule, 3, 0) for rule in ("half_located", "repeated_row")),
        *(
            ("unmatched", rule, 6, 1)
            for rule in ("empty_key", "no_phone", "half_located", "near_origin")
        ),
        ("unmatched", "repeated_row", 6, 1),
        ("unmatched", "bad_type", 6, 1),
        ("unmatched", "not_exhausted", 6, 2),
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), **TABLES)
    return run_cases(
        request, lambda query: collect_rows(QUERIES[query](spark, data_dir)), "query"
    )


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(results, query):
    assert_rows_equal(results[(query,)].result(), EXPECTED[query])
