"""Reports on a single match attempt: records grouped by match key and window, without retries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidmatch.operators import outcomes
from aidmatch.operators.matching import DEFAULT_RETRY_POLICY, RetryPolicy, first_attempt
from aidmatch.operators.messages import is_offer, is_request, incremented_counter
from aidmatch.schemas import MATCH_KEY, MATCHED
from aidmatch.sources.scratch import materialize


def message_ids_by_side(
    records: DataFrame, policy: RetryPolicy = DEFAULT_RETRY_POLICY
) -> DataFrame:
    """Collect sorted request and offer ids per match key and window. Each array holds only one window's ids."""

    def collect_sorted_ids(side_condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(side_condition, F.col("message_id"))))

    return (
        records.groupBy(policy.arrival().alias("arrival"), *MATCH_KEY)
        .agg(
            collect_sorted_ids(is_request()).alias("request_ids"),
            collect_sorted_ids(is_offer()).alias("offer_ids"),
        )
        .select(
            policy.start_of("arrival").alias("window_start"),
            *MATCH_KEY,
            "request_ids",
            "offer_ids",
        )
    )


def single_attempt_pairs(
    records: DataFrame, policy: RetryPolicy = DEFAULT_RETRY_POLICY
) -> DataFrame:
    """Pair each request with every offer in the same match key and window, using the matched table's columns."""
    matched_records = materialize(
        first_attempt(records, policy).filter("matched"), "met"
    )
    return outcomes.build_matched_pairs(matched_records).select(
        policy.start_of("settled").alias("window_start"), *MATCHED.names
    )


def unpaired_records(
    records: DataFrame, policy: RetryPolicy = DEFAULT_RETRY_POLICY
) -> DataFrame:
    """Return unmatched records with ``window_start``, an incremented attempt counter and ``next_step``."""
    return (
        first_attempt(records, policy)
        .filter(~F.col("matched"))
        .withColumn("processed", incremented_counter())
        .select(
            *records.columns,
            policy.start_of("arrival").alias("window_start"),
            F.when(F.col("processed") < policy.max_attempts, "retry")
            .otherwise("expire")
            .alias("next_step"),
        )
    )
