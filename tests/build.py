"""Helpers to read and write small test tables without Spark. All names, phone numbers and messages are synthetic."""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aidmatch.schemas import ENVELOPE, OFFER, REQUEST
from aidmatch.sources.folder import TABLES
from aidmatch.sources.topics import Topics

BASE_TIME = datetime(2025, 3, 3, tzinfo=UTC)
DEFAULT_KEY = {"city": "ribera", "necessity": "palas", "disponibility": "morning"}
TOPIC_TABLES = {REQUEST: "request_messages", OFFER: "offer_messages"}


def time_at(minutes: float = 0, seconds: float = 0) -> datetime:
    return BASE_TIME + timedelta(minutes=minutes, seconds=seconds)


def to_naive_utc(timestamp: datetime) -> datetime:
    """Drop the time zone from a UTC timestamp so it can be compared with collected results."""
    return timestamp.replace(tzinfo=None)


def make_delivery(
    side: str,
    message_id: int,
    published_at: datetime,
    value: bytes | None = ...,
    **fields,
) -> dict:
    """Build an on-time delivery. The payload is ``value`` if given, else ``DEFAULT_KEY`` merged with ``fields``."""
    payload = json.dumps(DEFAULT_KEY | fields).encode() if value is ... else value
    return {
        "type": side,
        "message_id": message_id,
        "publish_ts": published_at,
        "received_ts": published_at,
        "value": payload,
    }


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema.toNullable()))


def make_df(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def make_deliveries_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, StructType(list(ENVELOPE)).add("type", "string"))


def append_file(folder: Path | str, rows: Iterable[dict], schema: StructType) -> None:
    Path(folder).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, schema), Path(folder, f"{uuid4().hex}.parquet")
    )


def write_deliveries(topics: Topics, rows: Iterable[dict]) -> None:
    """Append one Parquet file of deliveries to each topic."""
    rows = list(rows)
    for side, folder in topics.by_side.items():
        append_file(folder, (row for row in rows if row["type"] == side), ENVELOPE)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(_to_arrow_table(rows, TABLES[name]), folder / f"{name}.parquet")
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def read_deliveries(data_dir: str) -> list[dict]:
    return [
        row | {"type": side}
        for side, table in TOPIC_TABLES.items()
        for row in read_rows(data_dir, table)
    ]


def split_into_chunks(
    rows: list[dict], num_chunks: int, order_by: str | None = None
) -> list[list[dict]]:
    """Split rows into contiguous chunks, sorting by the ``order_by`` column first if given."""
    rows = sorted(rows, key=lambda row: row[order_by]) if order_by else rows
    return [
        rows[len(rows) * i // num_chunks : len(rows) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]


@contextmanager
def failing_after(owner: type, method: str, calls: int) -> Iterator[None]:
    """Patch a method to raise ``OSError`` once, after ``calls`` successful calls."""
    original = getattr(owner, method)
    counter = count()

    def fail_once(*args, **kwargs):
        if next(counter) == calls:
            raise OSError("simulated crash")
        return original(*args, **kwargs)

    with patch.object(owner, method, fail_once):
        yield
