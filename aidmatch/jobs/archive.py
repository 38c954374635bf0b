"""Archive of the unmatched table, partitioned by day so that reports benefit from partition pruning.

The day is derived from the payload timestamp. Rows without a valid timestamp go to the null partition.
"""

import re
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from aidmatch.functions.clock import readable_day
from aidmatch.schemas import UNMATCHED
from aidmatch.sources.files import HadoopFileSystem, workspace

ARCHIVE_SCHEMA = StructType([*UNMATCHED, StructField("day", DateType())])


def _with_day_partition(unmatched_df: DataFrame) -> DataFrame:
    return unmatched_df.select(*UNMATCHED.names, readable_day("timestamp").alias("day"))


def write_archive(unmatched_df: DataFrame, path: str) -> None:
    """Write all rows to a new archive. Rebalancing writes small partitions as one file and splits skewed ones."""
    _with_day_partition(unmatched_df).hint("rebalance", "day").write.partitionBy(
        "day"
    ).parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive, including the ``day`` column. Filtering on ``day`` prunes partitions."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def list_archived_days(spark: SparkSession, path: str) -> list[date]:
    """Return the archive's partition dates in order, excluding the null partition."""
    matches = (
        re.fullmatch(r"day=([0-9-]{10})", name)
        for name in HadoopFileSystem(spark).names(path)
    )
    return [date.fromisoformat(match[1]) for match in matches if match]


def overwrite_day_partition(unmatched_df: DataFrame, path: str, day: date) -> None:
    """Overwrite one partition with that day's rows from ``unmatched_df``, leaving other partitions unchanged.

    The new partition is fully written to a staging directory before it is swapped in. The old one is backed up
    under ``_replaced``, which readers ignore, so that a bad reload can be rolled back.
    """
    fs = HadoopFileSystem(unmatched_df.sparkSession)
    partition_path = f"{path}/day={day.isoformat()}"
    with workspace(unmatched_df.sparkSession, path) as staging_dir:
        _with_day_partition(unmatched_df).filter(F.col("day") == day).drop("day").hint(
            "rebalance"
        ).write.parquet(f"{staging_dir}/rows")
        if fs.exists(partition_path):
            fs.make_folder(f"{path}/_replaced")
            fs.move(partition_path, f"{path}/_replaced/{day.isoformat()}-{uuid4().hex}")
        fs.move(f"{staging_dir}/rows", partition_path)
