"""Batch matching of stored messages: full replay, single attempts, and alternative strategies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidmatch import schemas
from aidmatch.jobs.replay import replay
from aidmatch.operators import matching, messages, outcomes
from aidmatch.plans.inputs import load_deliveries, load_records, materialize_records
from aidmatch.reports import alternatives, attempts
from aidmatch.schemas import MATCH_KEY
from aidmatch.sources import tables
from aidmatch.sources.folder import DataFolder
from aidmatch.sources.scratch import materialize, new_scratch_path

_PAIR_DETAIL_FIELDS = ("name", "phone", *messages.COORDINATE_FIELDS)
_EXPIRY_DETAIL_FIELDS = (*messages.TEXT_FIELDS, *messages.COORDINATE_FIELDS)


def match_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the result tables from the stored topics in one batch and return the outcome log."""
    run = replay(
        spark, DataFolder(spark, data_dir).topics, new_scratch_path(spark, "replay")
    )
    return spark.read.parquet(run.path("outcomes"))


def format_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build rows for the matched table from the stored topics."""
    record_outcomes = matching.fates(
        materialize_records(spark, data_dir, _PAIR_DETAIL_FIELDS)
    )
    return outcomes.matched_rows(materialize(record_outcomes.filter("matched"), "met"))


def format_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build rows for the unmatched table from the stored topics."""
    return outcomes.unmatched_rows(
        matching.fates(materialize_records(spark, data_dir, _EXPIRY_DETAIL_FIELDS))
    )


def matched_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stored topics' pairs to a new matched table, enforcing required columns, and read it back."""
    path = new_scratch_path(spark, "matched")
    tables.append_result(format_matched(spark, data_dir), path, schemas.MATCHED)
    return tables.read_matched(spark, path)


def unmatched_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stored topics' expired records to a new unmatched table and read it back."""
    path = new_scratch_path(spark, "unmatched")
    tables.append_result(format_unmatched(spark, data_dir), path, schemas.UNMATCHED)
    return tables.read_unmatched(spark, path)


def window_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup requests and offers by match key and one-minute window."""
    return attempts.message_ids_by_side(load_records(spark, data_dir))


def match_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all request-offer pairs that share a match key and were published in the same one-minute window."""
    return attempts.single_attempt_pairs(
        materialize_records(spark, data_dir, _PAIR_DETAIL_FIELDS)
    )


def partnerless_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with no match in their arrival window, along with their next step (retry or expire)."""
    unpaired = attempts.unpaired_records(materialize_records(spark, data_dir))
    return unpaired.select(
        "type", "message_id", "window_start", *MATCH_KEY, "processed", "next_step"
    )


def _filter_unpaired_records(
    spark: SparkSession, data_dir: str, column: str, value: str
) -> DataFrame:
    return (
        partnerless_records(spark, data_dir).filter(F.col(column) == value).drop(column)
    )


def requests_without_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests with no matching offer in their arrival window."""
    return _filter_unpaired_records(spark, data_dir, "type", schemas.REQUEST)


def offers_without_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offers with no matching request in their arrival window."""
    return _filter_unpaired_records(spark, data_dir, "type", schemas.OFFER)


def filter_retryable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with no match in their arrival window that still have attempts left."""
    return _filter_unpaired_records(spark, data_dir, "next_step", "retry")


def filter_exhausted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with no match in their arrival window and no attempts left."""
    return _filter_unpaired_records(spark, data_dir, "next_step", "expire")


def union_exhausted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests and offers that expire in their arrival window, using the unmatched table's schema."""
    unpaired = attempts.unpaired_records(
        materialize_records(spark, data_dir, _EXPIRY_DETAIL_FIELDS)
    )
    return outcomes.to_unmatched(unpaired.filter(F.col("next_step") == "expire"))


def match_across_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs that would match if form and call desk keys were normalized to the same vocabulary."""
    data = DataFolder(spark, data_dir)
    return alternatives.across_vocabularies(
        load_records(spark, data_dir), data["cities"], data["need_labels"]
    )


def assign_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match requests and offers one-to-one in FIFO order."""
    return alternatives.match_one_to_one(load_deliveries(spark, data_dir))
