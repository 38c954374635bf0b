"""A stored table with one row per key, updated incrementally using merge-on-read."""

from collections.abc import Callable, Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aidmatch.sources.tables import empty_table
from aidmatch.sources.versions import Version, VersionStore


class KeyedTable:
    """A merge-on-read table: merges append deltas, and reads aggregate them with the latest compacted base.

    ``agg_exprs`` returns the aggregates that reduce any subset of a key's rows to one row. They must be
    associative and commutative.
    ``compact`` writes a new base and can run concurrently with merges, since they write to separate directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        agg_exprs: Callable[[], Sequence[Column]],
    ):
        self._spark = spark
        self._changes = VersionStore(spark, f"{path}/changes")
        self._bases = VersionStore(spark, f"{path}/bases")
        self._schema = StructType.fromDDL(schema)
        self._key = tuple(key)
        self._combine = agg_exprs

    def _parts(self) -> tuple[list[Version], list[Version]]:
        """Return the current base, if any, and the uncompacted deltas, newest first."""
        base = self._bases.latest()
        compacted_through = base.notes["through"] if base else -1
        deltas = takewhile(
            lambda delta: delta.number > compacted_through, self._changes.newest_first()
        )
        return [base] if base else [], list(deltas)

    def _fold(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._key).agg(*self._combine())

    def _read(self, base: list[Version], deltas: list[Version]) -> DataFrame:
        paths = [version.path("rows") for version in (*base, *deltas)]
        if not paths:
            return empty_table(self._spark, self._schema)
        df = self._spark.read.schema(self._schema).parquet(*paths)
        return df if len(paths) == 1 else self._fold(df)

    def _write(self, store: VersionStore, df: DataFrame, metadata: dict) -> None:
        draft = store.draft(store.latest())
        df.sortWithinPartitions(*self._key).write.parquet(draft.path("rows"))
        store.complete(draft, metadata)

    def progress(self) -> dict:
        """Return the progress metadata of the latest merge, or an empty dict if there is none."""
        latest = self._changes.latest()
        return latest.notes if latest else {}

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._read(*self._parts())

    def lookup(self, *key_values: object) -> DataFrame:
        """Return the row for the given key, if any. Files are sorted by key, so the scan skips most of the data."""
        df = self.read()
        for name, value in zip(self._key, key_values, strict=True):
            df = df.filter(
                F.col(name).eqNullSafe(F.lit(value).cast(self._schema[name].dataType))
            )
        return df

    def merge(self, changes_df: DataFrame, progress: dict) -> None:
        """Upsert changes by appending one row per changed key. ``progress`` is committed atomically with the rows."""
        self._write(self._changes, self._fold(changes_df), progress)

    def compact(self) -> None:
        """Compact the current base and deltas into a new base to reduce aggregation at read time."""
        base, deltas = self._parts()
        if deltas:
            compacted_df = self._read(base, deltas).repartitionByRange(*self._key)
            self._write(self._bases, compacted_df, {"through": deltas[0].number})

    def obsolete_folders(self) -> list[str]:
        """List the directories superseded by compaction. They are safe to delete once no reader is using them."""
        base, *older_bases = list(self._bases.newest_first()) or [None]
        # Retain the last compacted delta because it may hold the table's progress metadata.
        compacted = [
            delta
            for delta in self._changes.newest_first()
            if base and delta.number < base.notes["through"]
        ]
        return sorted(version.folder for version in (*older_bases, *compacted))
