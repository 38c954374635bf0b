"""Queries that parse, validate and profile topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidmatch.operators import messages
from aidmatch.operators.matching import DEFAULT_RETRY_POLICY
from aidmatch.plans.inputs import load_deliveries, load_records
from aidmatch.reports import topics
from aidmatch.schemas import MATCH_KEY
from aidmatch.sources.folder import DataFolder
from aidmatch.sources.scratch import materialize


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both topics into typed records, tagged as requests or offers."""
    return load_records(spark, data_dir, messages.DETAIL_FIELDS)


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid messages to a quarantine table and return them with their rejection reason."""
    invalid = messages.invalid_deliveries(
        messages.decode(load_deliveries(spark, data_dir), ())
    )
    return materialize(invalid, "quarantine").select(
        "type", "message_id", "publish_ts", "reason", messages.payload_size()
    )


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile observed message fields, with their JSON types and first-seen times, to detect schema drift."""
    return topics.field_profile(load_deliveries(spark, data_dir))


def watermark_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deliveries that would be dropped at each allowed-lateness threshold."""
    return topics.watermark_losses(DataFolder(spark, data_dir).deliveries)


def tag_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's type, derived from its topic, and the corresponding sender ID."""
    return load_records(spark, data_dir, ["person_id"]).select(
        "type", "message_id", "person_id"
    )


def count_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's attempt counter as sent and after incrementing it for the first attempt of this run."""
    return load_records(spark, data_dir).select(
        "type",
        "message_id",
        F.col("processed").alias("sent"),
        messages.incremented_counter().alias("processed"),
    )


def match_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and offers per exact match key to identify hot keys and keys that never match."""
    predicates = {"requests": messages.is_request(), "offers": messages.is_offer()}
    return (
        load_records(spark, data_dir)
        .groupBy(*MATCH_KEY)
        .agg(
            *(
                F.count_if(predicate).alias(name)
                for name, predicate in predicates.items()
            )
        )
    )


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each delivery to the tumbling window of its first attempt, based on publish time."""
    windowed = DataFolder(spark, data_dir).deliveries.withColumn(
        "arrival", DEFAULT_RETRY_POLICY.arrival()
    )
    return windowed.select(
        "type",
        "message_id",
        "publish_ts",
        DEFAULT_RETRY_POLICY.start_of("arrival").alias("window_start"),
        DEFAULT_RETRY_POLICY.end_of("arrival").alias("window_end"),
    )


def default_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count empty and null values per record type and optional text field. Missing fields count as empty."""
    unpivoted = load_records(spark, data_dir, messages.TEXT_FIELDS).unpivot(
        "type", list(messages.TEXT_FIELDS), "field", "text"
    )
    return unpivoted.groupBy("type", "field").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("text") == "").alias("empty"),
        F.count_if(F.isnull("text")).alias("nulls"),
    )


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each record back to a JSON message with all known fields, including nulls."""
    return load_records(spark, data_dir, messages.DETAIL_FIELDS).select(
        "type", "message_id", "publish_ts", messages.encode_record().alias("value")
    )
