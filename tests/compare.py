"""Compare results as multisets of rows."""

import json
import math
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import zip_longest

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from aidmatch.sources.folder import TABLES


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run an in-process DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in TABLES:
            if table in query:
                # Use a table, not a view: Parquet statistics omit NaN, and DuckDB would use them for filter pushdown.
                conn.read_parquet(f"{data_dir}/{table}.parquet").create(table)
        return pa.table(conn.sql(query))


def _values(name: str, column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type):
        return column.to_numpy().astype("datetime64[us]").tolist()
    if pa.types.is_list(column.type):
        return [tuple(items) for items in column.to_pylist()]
    if name == "value" and pa.types.is_string(column.type):
        return [tuple(sorted(json.loads(text).items())) for text in column.to_pylist()]
    return column.to_pylist()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, normalising timestamps to naive UTC and JSON ``value`` columns to sorted items."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*map(_values, table.column_names, table.columns), strict=True))


def _sort_key(value: object) -> str:
    """Return a sort key that aligns approximately equal rows: non-float values first, then rounded floats."""
    if isinstance(value, tuple):
        return repr(
            [
                _sort_key(item)
                for item in sorted(value, key=lambda item: isinstance(item, float))
            ]
        )
    return f"{value + 0.0:.10g}" if isinstance(value, float) else repr(value)


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_values_equal, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b


def assert_rows_equal(
    actual: DataFrame | Sequence[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point rounding error."""
    actual_counts = Counter(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_counts = Counter(expected)
    unexpected, missing = (
        sorted(diff.elements(), key=_sort_key)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    mismatches = [
        pair for pair in zip_longest(unexpected, missing) if not _values_equal(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {actual_counts.total()} rows differ; (got, wanted): {mismatches[:3]}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, re.match(r"\w+", str(field.type))[0]) for field in table.schema
    ]


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as a DuckDB query against ``data_dir``."""
    expected = run_sql(data_dir, query)
    actual = result_df.toArrow()
    assert _column_types(actual) == _column_types(expected)
    assert_rows_equal(collect_rows(actual), collect_rows(expected))
