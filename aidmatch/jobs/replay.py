"""Rebuild the result tables from stored messages in one batch."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidmatch.operators import matching, messages, outcomes
from aidmatch.operators.matching import DEFAULT_RETRY_POLICY, RetryPolicy
from aidmatch.schemas import MATCHED
from aidmatch.sources.scratch import materialize, new_scratch_path, write_and_reload
from aidmatch.sources.tables import read_table, spread, append_in_parallel
from aidmatch.sources.topics import Topics, require_settings
from aidmatch.sources.versions import Version, VersionStore


def replay(
    spark: SparkSession,
    topics: Topics,
    output_path: str,
    policy: RetryPolicy = DEFAULT_RETRY_POLICY,
    with_log: bool = True,
) -> Version:
    """Match all messages in ``topics`` with the same semantics as the streaming matcher, and write the results.

    Each run writes a new version directory under ``output_path``, which is visible only once committed. Reruns
    therefore never duplicate rows, and a failed run leaves the previous results intact. Each version contains:

    - ``matched`` and ``unmatched``: the two result tables;
    - ``refused``: pairs with a null key field;
    - ``quarantine``: invalid messages with their raw bytes and rejection reason;
    - ``outcomes``: every match and expiry with its source message IDs, unless ``with_log`` is false;
    - ``records``: every record with its final status.
    """
    require_settings(topics=topics, output=output_path)
    decoded_df = messages.decode(spread(topics.read(spark), "message_id"))
    decoded_df = materialize(
        decoded_df.withColumn("value", F.when(F.isnotnull("reason"), F.col("value"))),
        "decoded",
    )

    store = VersionStore(spark, output_path)
    version = store.draft(store.latest())
    resolved_df = write_and_reload(
        matching.fates(messages.valid_records(decoded_df), policy),
        version.path("records"),
    )
    tiles_df = outcomes.build_matched_tiles(resolved_df, with_log)
    tiles_path = new_scratch_path(spark, "tiles")
    append_in_parallel(
        {
            tiles_path: tiles_df,
            version.path("unmatched"): outcomes.unmatched_rows(resolved_df, policy),
            version.path("quarantine"): messages.invalid_deliveries(decoded_df),
        }
    )
    pairs_df = outcomes.explode_pairs(read_table(spark, tiles_path, tiles_df.schema))
    matched_df = pairs_df.select(MATCHED.names)
    is_key_complete = messages.has_complete_key()
    log_tables = (
        {"outcomes": outcomes.outcome_log(resolved_df, policy, pairs_df)}
        if with_log
        else {}
    )
    version.write(
        {
            "matched": matched_df.filter(is_key_complete),
            "refused": matched_df.filter(~is_key_complete),
            **log_tables,
        }
    )
    store.complete(version, asdict(policy))
    return version


def read_replay_table(
    spark: SparkSession, output_path: str, table_name: str
) -> DataFrame:
    """Read a table from the latest committed replay under ``output_path``."""
    version = VersionStore(spark, output_path).latest()
    if version is None:
        raise ValueError(f"no complete replay under {output_path}")
    return spark.read.parquet(version.path(table_name))
