"""Intermediate tables stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from aidmatch.sources.files import TempFolderManager

# Maps each application ID to its cleanup manager and scratch directory.
_scratch_by_application: dict[str, tuple[TempFolderManager, str]] = {}
_registry_lock = Lock()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch directory."""
    app_id = spark.sparkContext.applicationId
    with _registry_lock:
        if app_id not in _scratch_by_application:
            scratch_root = _get_scratch_root(spark)
            temp_manager = TempFolderManager(spark)
            _scratch_by_application[app_id] = temp_manager, temp_manager.make(
                scratch_root, "aidmatch"
            )
        _, scratch_dir = _scratch_by_application[app_id]
    return f"{scratch_dir}/{label}-{uuid4().hex}"


def release_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch directory, invalidating any DataFrames that read from it."""
    temp_manager, _ = _scratch_by_application.pop(
        spark.sparkContext.applicationId, (None, None)
    )
    if temp_manager:
        temp_manager.remove_all()


def write_and_reload(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table with the given writer ``options`` and read it back."""
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as a scratch table for reuse, truncating the lineage.

    Unlike a row-based checkpoint, the table is columnar and has a known size, which enables column pruning
    and gives the join planner accurate statistics.
    """
    return write_and_reload(rows, new_scratch_path(rows.sparkSession, label))
