"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.compare import assert_rows_equal, collect_rows

Row = tuple[int | None, str | None]

_SYLLABLES = "ba ce di fo gu ha je ki lo mu ña pé ri so tu vö wa xe yi zo".split()
_STOP_WORDS = "the of and a to in is it".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "two  words\n",
    "nul\x00byte and no\u00a0break and \x1c separators \x85 too",
    "\ufeffÉmoji 🙂🙂 İstanbul ẞ 漢字かな e\u0301",
    "x" * 5000,
    "again " * 400,
    "\n".join(["a line that comes back"] * 40),
]

# Names that collide with output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "score predicted spans sanitized_text overlaps contaminated removed n_links component quality row row_key set_key "
    "count term bucket start _result _row_key _text_key _treatments _found _salt a.b"
).split()


def words(rng: random.Random, count: int) -> list[str]:
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(count)
    ]


def generate_prose(rng: random.Random, num_lines: int = 4) -> str:
    def generate_sentence() -> str:
        return " ".join(words(rng, rng.randint(6, 16))).capitalize() + "."

    return "\n".join(
        " ".join(generate_sentence() for _ in range(rng.randint(1, 4)))
        for _ in range(num_lines)
    )


def apply_random_edits(rng: random.Random, original: list[str], num_edits: int) -> str:
    """Replace a random word with zero to two new words, ``num_edits`` times, and return the joined text."""
    edited = list(original)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + 1] = words(rng, rng.randint(0, 2))
    return " ".join(edited)


def build_rows_with_edge_cases(texts: Iterable[str | None]) -> list[Row]:
    """Assign IDs to ``texts`` and the edge cases, then add a duplicate row and duplicate, null and int64 limit IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, rows[2][1]),
        (None, rows[0][1]),
        (-(2**63), rows[3][1]),
        (2**63 - 1, rows[3][1]),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Row], num_partitions: int = 3
) -> DataFrame:
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        pa.schema({"doc_id": "int64", "text": "string"}),
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def read_document_rows(data_dir: str) -> list[Row]:
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ]


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create("documents")
        expected = pa.table(conn.sql(query))
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, collect_rows(expected))
