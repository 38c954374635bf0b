"""Queries that look up results for the phone search log."""

from pyspark.sql import DataFrame, SparkSession

from aidmatch.plans.inputs import materialize_records
from aidmatch.reports import searches
from aidmatch.sources.folder import DataFolder


def matched_by_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored matched pairs for each searched phone number."""
    data = DataFolder(spark, data_dir)
    return searches.pairs_for_searches(data["phone_searches"], data["matched_history"])


def unmatched_by_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expired requests and offers for each searched phone number."""
    data = DataFolder(spark, data_dir)
    return searches.expired_for_searches(
        data["phone_searches"], data["unmatched_history"]
    )


def phone_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each search's phone number is in the matched table, the unmatched table, both or neither."""
    data = DataFolder(spark, data_dir)
    return searches.phone_status(
        data["phone_searches"], data["matched_history"], data["unmatched_history"]
    )


def phone_status_any_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up stored rows for each search by normalized phone number, ignoring spaces, dashes and prefixes."""
    data = DataFolder(spark, data_dir)
    return searches.status_by_number(
        data["phone_searches"], data["matched_history"], data["unmatched_history"]
    )


def status_at_search_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each searched phone number's status as of the search time, including pending records."""
    records = materialize_records(spark, data_dir, ["phone"])
    return searches.status_at_search_time(
        DataFolder(spark, data_dir)["phone_searches"], records
    )
