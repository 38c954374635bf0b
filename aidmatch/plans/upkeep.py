"""Queries that validate, archive and maintain stored tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidmatch.functions.clock import utc_day
from aidmatch.jobs import archive
from aidmatch.jobs.directory import contact_directory, update_directory
from aidmatch.reports import quality
from aidmatch.reports.alerts import is_alert
from aidmatch.sources.folder import RESULT_TABLES, DataFolder
from aidmatch.sources.scratch import new_scratch_path
from aidmatch.sources.tables import check_schema


def result_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per city in each result table. A missing table is treated as empty."""
    data = DataFolder(spark, data_dir)
    return quality.rows_per_city(data["matched_history"], data["unmatched_history"])


def result_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the schemas of both result tables, then count the rows that fail each data quality rule."""
    data = DataFolder(spark, data_dir)
    for table, schema in RESULT_TABLES.items():
        check_schema(spark, data.path(table), schema)
    return quality.check_results(data["matched_history"], data["unmatched_history"])


def archive_unmatched_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the unmatched table by day, overwrite the latest partition, and count the archived rows and alerts."""
    unmatched = DataFolder(spark, data_dir)["unmatched_history"]
    path = new_scratch_path(spark, "archive")
    archive.write_archive(unmatched, path)
    if days := archive.list_archived_days(spark, path):
        archive.overwrite_day_partition(unmatched, path, days[-1])
    archived = archive.read_archive(spark, path)
    return archived.groupBy("day", "type").agg(
        F.count("*").alias("stored_rows"), F.count_if(is_alert()).alias("alerts")
    )


def contact_directory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the contact directory from all but the latest day, upsert the latest day, and return the table."""
    registrations = DataFolder(spark, data_dir)["registrations"]
    directory = contact_directory(spark, new_scratch_path(spark, "directory"))
    if latest_day := registrations.agg(utc_day(F.max("submitted_ts"))).first()[0]:
        update_directory(directory, registrations, latest_day - timedelta(days=1))
        update_directory(directory, registrations, latest_day)
    return directory.read()
