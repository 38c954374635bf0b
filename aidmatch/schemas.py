"""Explicit schemas and constants shared by the producers, the matcher and the reports."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Values of the ``type`` column: a request for help and an offer of help.
REQUEST = "affected"
OFFER = "volunteer"
SIDES = (REQUEST, OFFER)

# Join key for matching requests to offers. ``disponibility`` is the time slot.
MATCH_KEY = ("city", "necessity", "disponibility")

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_INSTANT = TimestampType()


def _schema(required: tuple[str, ...], /, **columns: DataType) -> StructType:
    return StructType(
        [
            StructField(name, data_type, name not in required)
            for name, data_type in columns.items()
        ]
    )


# One delivery of a message from a topic. ``value`` is expected to be a UTF-8 JSON object.
ENVELOPE = _schema(
    ("message_id", "publish_ts", "received_ts"),
    message_id=_LONG,
    routing_key=_TEXT,
    publish_ts=_INSTANT,
    received_ts=_INSTANT,
    value=BinaryType(),
)

# A delivery rejected by the matcher, with its side and the rejection reason.
QUARANTINE = StructType(
    [StructField("type", _TEXT), *ENVELOPE, StructField("reason", _TEXT)]
)

MATCHED = _schema(
    MATCH_KEY,
    city=_TEXT,
    necessity=_TEXT,
    disponibility=_TEXT,
    affected_name=_TEXT,
    affected_phone=_TEXT,
    volunteer_name=_TEXT,
    volunteer_phone=_TEXT,
    affected_latitude=_DOUBLE,
    affected_longitude=_DOUBLE,
)

UNMATCHED = _schema(
    ("type",),
    type=_TEXT,
    timestamp=_TEXT,
    name=_TEXT,
    phone=_TEXT,
    category=_TEXT,
    message=_TEXT,
    necessity=_TEXT,
    city=_TEXT,
    disponibility=_TEXT,
    processed=_LONG,
    affected_latitude=_DOUBLE,
    affected_longitude=_DOUBLE,
)

REGISTRATIONS = _schema(
    ("registration_id", "submitted_ts"),
    registration_id=_LONG,
    submitted_ts=_INSTANT,
    user_type=_TEXT,
    name=_TEXT,
    phone=_TEXT,
    category=_TEXT,
    necessity=_TEXT,
    city=_TEXT,
    disponibility=_TEXT,
    message=_TEXT,
)

REQUEST_CALLS = _schema(
    ("request_id", "created_ts"),
    request_id=_LONG,
    affected_no=_LONG,
    created_ts=_INSTANT,
    name=_TEXT,
    phone_number=_LONG,
    category=_TEXT,
    message=_TEXT,
    necessity=_TEXT,
    city=_TEXT,
    disponibility=_TEXT,
    lat_offset=_DOUBLE,
    lon_offset=_DOUBLE,
)

OFFER_CALLS = _schema(
    ("offer_id", "created_ts"),
    offer_id=_LONG,
    volunteer_no=_LONG,
    created_ts=_INSTANT,
    name=_TEXT,
    phone_number=_LONG,
    category=_TEXT,
    message=_TEXT,
    necessity=_TEXT,
    city=_TEXT,
    disponibility=_TEXT,
)

PHONE_SEARCHES = _schema(
    ("search_id", "searched_ts"), search_id=_LONG, searched_ts=_INSTANT, phone=_TEXT
)

CITIES = _schema(
    ("city",), city=_TEXT, form_label=_TEXT, latitude=_DOUBLE, longitude=_DOUBLE
)

_NEED_COLUMNS = (
    "necessity_label",
    "category_label",
    "necessity_code",
    "category_code",
    "feed_necessity",
)
NEED_LABELS = _schema(_NEED_COLUMNS, **dict.fromkeys(_NEED_COLUMNS, _TEXT))
