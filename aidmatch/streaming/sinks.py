"""Exactly-once sinks for cases Spark's file sink does not support: multiple tables, shared tables, and upserts.

After a failure Spark replays the last micro-batch. Both sinks store the batch id together with the
results, so they can detect a replay.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from aidmatch.sources.files import HadoopFileSystem, workspace
from aidmatch.sources.keyed import KeyedTable
from aidmatch.sources.scratch import write_and_reload
from aidmatch.sources.tables import BULK_WRITE_OPTIONS, ensure_appendable
from aidmatch.sources.versions import Version, VersionStore
from aidmatch.streaming.runtime import StreamSettings, start


@dataclass(frozen=True)
class MicroBatch:
    """The input rows and state passed to a batch step.

    ``previous`` holds the metadata and tables saved by the previous batch. The step saves this batch's metadata
    in ``notes`` and its tables in ``own``. Older batch directories are kept while ``notes["retained"]`` lists them.
    """

    rows: DataFrame
    previous: Version | None
    own: Version
    workspace: str
    notes: dict = field(default_factory=dict)

    @property
    def before(self) -> dict:
        """The previous batch's metadata, or an empty dict for the first batch."""
        return self.previous.notes if self.previous else {}

    def keep(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize a temporary table that exists until the batch's results are written."""
        return write_and_reload(df, f"{self.workspace}/{label}", **BULK_WRITE_OPTIONS)


# Transforms a micro-batch into output DataFrames, keyed by table name.
BatchStep = Callable[[MicroBatch], Mapping[str, DataFrame]]


def _batch_progress(batch_df: DataFrame, batch_id: int) -> dict:
    return {
        "query": batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        ),
        "batch": batch_id,
    }


def _is_new_batch(progress: dict, committed_progress: dict) -> bool:
    if not committed_progress:
        return True
    if committed_progress["query"] != progress["query"]:
        raise ValueError(
            "this output was written under another checkpoint; its rows would be counted twice"
        )
    return progress["batch"] > committed_progress["batch"]


def append_each_batch(
    df: DataFrame,
    process_batch: BatchStep,
    table_paths: Mapping[str, str],
    settings: StreamSettings,
) -> StreamingQuery:
    """Run ``process_batch`` on every micro-batch and append its results exactly once to plain Parquet tables.

    Results are first staged in the batch's own directory. Once committed they are never recomputed, and
    those named in ``table_paths`` are moved to their target tables. The rest remain for the next batch to
    read. The target tables may contain existing rows and have other writers.
    """
    spark = df.sparkSession
    fs = HadoopFileSystem(spark)
    version_store = VersionStore(spark, settings.batches)
    for table_path in table_paths.values():
        ensure_appendable(spark, table_path)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        current = previous = version_store.latest()
        progress = _batch_progress(batch_df, batch_id)
        if _is_new_batch(progress, previous.notes if previous else {}):
            current = version_store.draft(previous)
            with workspace(spark, current.folder) as temp_dir:
                micro_batch = MicroBatch(batch_df, previous, current, temp_dir)
                current.write(process_batch(micro_batch))
            current = replace(current, notes=micro_batch.notes | progress)
            version_store.complete(current, current.notes)
        for name, table_path in table_paths.items():
            fs.move_rows(current.path(name), table_path)
        retained_names = (
            name
            for version in (current, previous)
            if version
            for name in (version.name, *version.notes.get("retained", ()))
        )
        version_store.prune(
            keep={f"{version_store.root}/{name}" for name in retained_names}
        )

    return start(df.writeStream.foreachBatch(write_batch), spark, settings)


def merge_batch(table: KeyedTable, changes_df: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch into ``table``, skipping it if ``batch_id`` has already been committed."""
    progress = _batch_progress(changes_df, batch_id)
    if _is_new_batch(progress, table.progress()):
        table.merge(changes_df, progress)


def merge_each_batch(
    changes_df: DataFrame, table: KeyedTable, settings: StreamSettings
) -> StreamingQuery:
    """Merge a stream of changes exactly once into ``table``, which is the job's only state."""
    writer = changes_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: merge_batch(table, batch_df, batch_id)
    )
    return start(writer, changes_df.sparkSession, settings)
