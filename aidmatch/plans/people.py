"""Queries about requesters and volunteers."""

from pyspark.sql import DataFrame, SparkSession

from aidmatch.reports import people
from aidmatch.sources.folder import DataFolder


def never_helped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people whose requests expired and who were never matched for that necessity, for follow-up calls."""
    data = DataFolder(spark, data_dir)
    return people.never_helped(data["matched_history"], data["unmatched_history"])


def volunteer_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the people matched with each volunteer, and how many of them have no other volunteer."""
    return people.volunteer_workload(DataFolder(spark, data_dir)["matched_history"])


def volunteer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new volunteers."""
    return people.volunteer_retention(DataFolder(spark, data_dir)["feed_offers"])


def duplicate_registrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate registrants whose name or phone number differs by one character."""
    return people.duplicate_registrants(DataFolder(spark, data_dir)["registrations"])


def follow_up_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of five matched contacts per city and necessity to verify help arrived."""
    return people.follow_up_sample(DataFolder(spark, data_dir)["matched_history"])


def aid_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of people linked by matches, so each can be assigned one coordinator."""
    return people.aid_networks(DataFolder(spark, data_dir)["matched_history"])


def resolve_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group callers who share phone numbers into households to avoid double-counting demand."""
    data = DataFolder(spark, data_dir)
    return people.households(data["feed_requests"], data["feed_offers"])


def helper_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank people by how much help depends on them, directly or transitively through those they helped."""
    return people.helper_rank(DataFolder(spark, data_dir)["matched_history"])
