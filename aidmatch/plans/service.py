"""Service-level metrics for the matcher."""

from pyspark.sql import DataFrame, SparkSession

from aidmatch.plans.inputs import load_records, materialize_records
from aidmatch.reports import service


def record_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's outcome (matched or expired), outcome time, attempt count and partner count."""
    return service.record_fates(materialize_records(spark, data_dir))


def daily_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and offers matched overall and on the first attempt, per day, city and necessity."""
    return service.daily_match_rates(load_records(spark, data_dir))


def wait_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-to-match percentiles per city and necessity."""
    return service.wait_percentiles(materialize_records(spark, data_dir))


def waiting_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's hourly backlog of requests and offers, and when it peaked."""
    return service.waiting_backlog(load_records(spark, data_dir))


def largest_match_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 many-to-many match groups by pair count."""
    return service.largest_groups(load_records(spark, data_dir))


def expiry_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify expired requests by cause: timing mismatch, slot mismatch or no offers."""
    return service.expiry_reasons(load_records(spark, data_dir))


def next_offer_after_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first compatible offer that arrived after each request expired."""
    return service.next_offer_after_expiry(materialize_records(spark, data_dir))


def retry_policy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate matching outcomes for all messages under different window lengths and attempt limits."""
    return service.policy_sweep(load_records(spark, data_dir))
