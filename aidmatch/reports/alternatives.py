"""Alternative matching strategies, for comparison with the service's many-to-many matching on exact keys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aidmatch.operators import assignment, messages
from aidmatch.operators.matching import DEFAULT_RETRY_POLICY, RetryPolicy, fates
from aidmatch.operators.outcomes import build_pairs
from aidmatch.operators.vocabulary import to_desk_vocabulary
from aidmatch.schemas import MATCH_KEY
from aidmatch.sources.scratch import materialize


def across_vocabularies(
    records: DataFrame,
    cities: DataFrame,
    need_labels: DataFrame,
    policy: RetryPolicy = DEFAULT_RETRY_POLICY,
) -> DataFrame:
    """Match after mapping form keys to the desk vocabulary. ``bridged`` flags pairs whose original keys differed."""
    keyed_records = records.filter(messages.has_complete_key()).withColumn(
        "sent_key", F.struct(*MATCH_KEY)
    )
    normalized = materialize(
        to_desk_vocabulary(keyed_records, cities, need_labels), "translated"
    )
    matched = materialize(fates(normalized, policy).filter("matched"), "met")
    request_cols = [
        F.col("message_id").alias("request_message_id"),
        F.col("sent_key").alias("request_sent_key"),
    ]
    offer_cols = [
        F.col("message_id").alias("offer_message_id"),
        F.col("sent_key").alias("offer_sent_key"),
    ]
    return build_pairs(matched, request_cols, offer_cols).select(
        policy.start_of("settled").alias("window_start"),
        *MATCH_KEY,
        "request_message_id",
        "offer_message_id",
        (F.col("request_sent_key") != F.col("offer_sent_key")).alias("bridged"),
    )


def match_one_to_one(
    deliveries: DataFrame,
    policy: RetryPolicy = DEFAULT_RETRY_POLICY,
    runs_per_stretch: int = assignment.RUNS_PER_SEGMENT,
) -> DataFrame:
    """Match one-to-one in FIFO order, after deduplicating to the first valid delivery per message ID and type."""
    dedup_window = Window.partitionBy("message_id", "type").orderBy("received_ts")
    first_deliveries = (
        messages.decode(deliveries, ())
        .filter(F.isnull("reason"))
        .withColumn("delivery", F.row_number().over(dedup_window))
        .filter((F.col("delivery") == 1) & messages.has_complete_key())
    )
    return assignment.assign(first_deliveries, policy, runs_per_stretch)
