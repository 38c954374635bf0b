"""Batch and streaming I/O for Parquet tables with explicit schemas."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aidmatch import schemas
from aidmatch.sources.files import HadoopFileSystem, TempFolderManager

_MAX_PARALLEL_WRITES = 8
_STAGED_MARKER = "_STAGED"

_HIGH_CARDINALITY_COLUMNS = (
    *("message_id", "publish_ts", "received_ts", "value"),
    *("person_id", "timestamp", "name", "phone", "message", "latitude", "longitude"),
)
# Parquet options for high-volume tables. Each row group is read by one task, so small row groups let the whole
# cluster parse a few large files in parallel. Dictionary encoding is disabled for columns that would overflow it.
BULK_WRITE_OPTIONS = {"parquet.block.size": str(8 << 20)} | {
    f"parquet.enable.dictionary#{name}": "false" for name in _HIGH_CARDINALITY_COLUMNS
}


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with the given schema. The path must exist."""
    return spark.read.schema(schema).parquet(path)


def _escape_glob(path: str) -> str:
    """Return a glob matching only ``path``. The streaming file source requires a glob or an existing directory."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a table's existing and newly added files. ``path`` may also be a single file."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(
        _escape_glob(path) if HadoopFileSystem(spark).is_file(path) else path
    )


def stream_result(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a result table that may not exist yet. See ``stream_table``."""
    return stream_table(
        spark,
        path if HadoopFileSystem(spark).exists(path) else _escape_glob(path),
        schema,
        files_per_batch,
    )


def spread(scan: DataFrame, column: str) -> DataFrame:
    """Repartition a scan by ``column`` if it has too few splits to parallelize expensive per-row work.

    Large tables already have enough splits and are not shuffled. The count is capped to avoid tiny partitions.
    """
    num_splits = scan.rdd.getNumPartitions()
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(min(num_cores, 4 * num_splits), column)
        if 0 < 2 * num_splits <= num_cores
        else scan
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(
            [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def read_result(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a result table, or return an empty DataFrame if it does not exist yet. Other errors propagate."""
    return (
        read_table(spark, path, schema)
        if HadoopFileSystem(spark).exists(path)
        else empty_table(spark, schema)
    )


def read_matched(spark: SparkSession, path: str) -> DataFrame:
    """Read the table of matched pairs."""
    return read_result(spark, path, schemas.MATCHED)


def read_unmatched(spark: SparkSession, path: str) -> DataFrame:
    """Read the table of requests and offers that exhausted their match attempts."""
    return read_result(spark, path, schemas.UNMATCHED)


def check_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    """Raise ``ValueError`` if a table exists at ``path`` and its column names or types differ from ``schema``."""
    if all(name.startswith(("_", ".")) for name in HadoopFileSystem(spark).names(path)):
        return
    actual = set(spark.read.parquet(path).dtypes)
    expected = {(field.name, field.dataType.simpleString()) for field in schema}
    if actual != expected:
        raise ValueError(
            f"{path} lacks {sorted(expected - actual)} and has undeclared {sorted(actual - expected)}"
        )


def append_in_parallel(dfs_by_path: Mapping[str, DataFrame]) -> None:
    """Append each DataFrame to its path. Writes run concurrently so that small jobs can share the cluster."""

    def append(df: DataFrame, path: str) -> None:
        df.write.options(**BULK_WRITE_OPTIONS).mode("append").parquet(path)

    with ThreadPoolExecutor(_MAX_PARALLEL_WRITES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(df.sparkSession)(append), df, path)
            for path, df in dfs_by_path.items()
        ]
    for future in futures:
        future.result()


def ensure_appendable(spark: SparkSession, path: str) -> None:
    """Create the table directory if needed. Raise ``ValueError`` if it is managed by Spark's file sink."""
    fs = HadoopFileSystem(spark)
    if fs.exists(f"{path}/_spark_metadata"):
        raise ValueError(
            f"{path} belongs to a file sink, whose log would hide appended rows"
        )
    fs.make_folder(path)


def append_result(
    df: DataFrame, path: str, schema: StructType, idempotency_key: str | None = None
) -> None:
    """Append to a result table, creating it if needed. A null in a non-nullable column fails the write.

    Rows are staged, marked complete and then moved into the table, because Spark's native appends to one path
    share a staging directory and cannot run concurrently. With an ``idempotency_key``, the marker is retained
    and a retry only finishes an interrupted move. Without one, a failure rolls back any files already moved,
    so the whole append can be retried.
    """
    spark = df.sparkSession
    check_schema(spark, path, schema)
    ensure_appendable(spark, path)
    columns = [
        (
            F.col(field.name)
            if field.nullable
            else F.coalesce(
                field.name, F.raise_error(f"{field.name} is required")
            ).alias(field.name)
        )
        for field in schema
    ]
    fs = HadoopFileSystem(spark)
    temp_manager = TempFolderManager(spark)

    def stage_rows(parent_dir: str) -> str:
        staging_dir = temp_manager.make(parent_dir, "_append")
        df.select(columns).write.parquet(f"{staging_dir}/rows")
        fs.write_text(f"{staging_dir}/{_STAGED_MARKER}", "")
        return f"{staging_dir}/rows"

    if idempotency_key:
        attempts_dir = f"{path}/_appends/{idempotency_key}"
        staged = [
            name
            for name in fs.names(attempts_dir)
            if fs.exists(f"{attempts_dir}/{name}/{_STAGED_MARKER}")
        ]
        fs.move_rows(
            f"{attempts_dir}/{staged[0]}/rows" if staged else stage_rows(attempts_dir),
            path,
        )
    else:
        try:
            _move_with_rollback(fs, stage_rows(path), path)
        finally:
            temp_manager.remove_all()


def _move_with_rollback(fs: HadoopFileSystem, source_dir: str, table_dir: str) -> None:
    staged_files = set(fs.names(source_dir))
    try:
        fs.move_rows(source_dir, table_dir)
    except Exception:
        for name in staged_files - set(fs.names(source_dir)):
            fs.move(f"{table_dir}/{name}", f"{source_dir}/{name}")
        raise
