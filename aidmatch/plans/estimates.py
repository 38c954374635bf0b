"""Approximate queries based on sketches."""

from pyspark.sql import DataFrame, SparkSession

from aidmatch.plans.inputs import load_records
from aidmatch.reports import estimates
from aidmatch.sources.folder import DataFolder
from aidmatch.sources.scratch import materialize


def approx_people_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct people requesting or offering help by city and day, by city, by day and overall."""
    return estimates.people_counts(load_records(spark, data_dir, ["phone"]))


def approx_delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's typical and worst delivery delays on both topics, and the deliveries past the deadline."""
    return estimates.delivery_delays(DataFolder(spark, data_dir).deliveries)


def approx_frequent_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each topic's heavy-hitter phone numbers without keeping a count for every number."""
    return estimates.frequent_phones(load_records(spark, data_dir, ["phone"]))


def approx_known_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a compact membership filter of known phone numbers and screen searches using only that filter."""
    data = DataFolder(spark, data_dir)
    phone_filter = estimates.build_known_phones_filter(
        data["matched_history"], data["unmatched_history"]
    )
    return estimates.screen_searches(
        data["phone_searches"], materialize(phone_filter, "known-phones")
    )
