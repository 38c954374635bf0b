"""Load query inputs from a data folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aidmatch.operators.messages import parse_deliveries
from aidmatch.sources.folder import DataFolder
from aidmatch.sources.scratch import materialize
from aidmatch.sources.tables import spread


def load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries from both topics, partitioned for parsing."""
    return spread(DataFolder(spark, data_dir).deliveries, "message_id")


def load_records(
    spark: SparkSession, data_dir: str, details: Sequence[str] = ()
) -> DataFrame:
    """Load valid messages from both topics with their key, counter and ``details``, for single-pass queries."""
    return parse_deliveries(load_deliveries(spark, data_dir), details)


def materialize_records(
    spark: SparkSession, data_dir: str, details: Sequence[str] = ()
) -> DataFrame:
    """Materialize the result of ``load_records`` so multi-pass queries parse the JSON only once."""
    return materialize(load_records(spark, data_dir, details), "records")
