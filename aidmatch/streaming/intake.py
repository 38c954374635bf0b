"""Streaming jobs upstream of the matcher: form and call ingestion, payload repair and deduplication."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aidmatch.jobs.publishing import route_registrations
from aidmatch.operators import calls
from aidmatch.operators.frames import union_by_name
from aidmatch.operators.repair import repair_payloads
from aidmatch.schemas import ENVELOPE, OFFER, REQUEST, SIDES
from aidmatch.sources.topics import Topics, require_settings, tag_side, to_envelopes
from aidmatch.streaming.runtime import StreamSettings, start_parquet_sink
from aidmatch.streaming.sinks import MicroBatch, append_each_batch


def start_form_intake(
    registrations_df: DataFrame,
    cities_df: DataFrame,
    need_labels_df: DataFrame,
    topics: Topics,
    rejected_path: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Publish a stream of registrations to the topics and append rejected records to ``rejected_path``."""
    require_settings(topics=topics, rejected=rejected_path)
    return append_each_batch(
        registrations_df,
        lambda batch: route_registrations(batch.rows, cities_df, need_labels_df),
        {**topics.by_side, "rejected": rejected_path},
        settings,
    )


def _split_by_side(envelopes_df: DataFrame) -> dict[str, DataFrame]:
    return {
        side: envelopes_df.filter(F.col("type") == side).select(ENVELOPE.names)
        for side in SIDES
    }


def start_call_intake(
    request_calls_df: DataFrame,
    offer_calls_df: DataFrame,
    cities_df: DataFrame,
    topics: Topics,
    settings: StreamSettings,
) -> StreamingQuery:
    """Publish each entry from both call log streams exactly once, using its ID and call timestamp."""
    require_settings(topics=topics)
    requests_df = to_envelopes(
        calls.request_messages(request_calls_df, cities_df), "request_id", "created_ts"
    )
    offers_df = to_envelopes(
        calls.offer_messages(offer_calls_df), "offer_id", "created_ts"
    )
    envelopes_df = union_by_name(
        tag_side(requests_df, REQUEST), tag_side(offers_df, OFFER)
    )
    return append_each_batch(
        envelopes_df, lambda batch: _split_by_side(batch.rows), topics.by_side, settings
    )


def start_recovery(
    quarantined_df: DataFrame, topics: Topics, output_dir: str, settings: StreamSettings
) -> StreamingQuery:
    """Consume the quarantine stream and republish each message that ``repair_payloads`` fixes, exactly once.

    Messages keep their IDs and timestamps, so a replay assigns them to their original windows. The source table is
    not modified. Each row is written either to ``<output_dir>/recovered``, with the ``repaired`` payload alongside
    the original, or unchanged to ``<output_dir>/quarantine``.
    """
    require_settings(topics=topics, output=output_dir)

    def process_batch(batch: MicroBatch) -> dict[str, DataFrame]:
        repairs_df = batch.keep(repair_payloads(batch.rows), "tried")
        recovered_df = repairs_df.filter(F.isnotnull("repaired"))
        failed_df = repairs_df.filter(F.isnull("repaired")).drop("repaired")
        envelopes_by_side = _split_by_side(
            recovered_df.withColumn("value", F.col("repaired"))
        )
        return envelopes_by_side | {"recovered": recovered_df, "quarantine": failed_df}

    output_paths = topics.by_side | {
        name: f"{output_dir}/{name}" for name in ("recovered", "quarantine")
    }
    return append_each_batch(quarantined_df, process_batch, output_paths, settings)


def _deduplicate_within_partitions(
    deliveries_df: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Drop duplicates within each Arrow batch, without a shuffle.

    Streaming deduplication has no map-side step, so every copy of a heavily duplicated message would
    otherwise be shuffled to one task. Only ``key_cols`` are serialized to Python.
    """

    @F.arrow_udf("boolean")
    def is_first_occurrence(keys: pa.Array) -> pa.Array:
        indexed_keys = pa.Table.from_struct_array(keys).append_column(
            "row", [np.arange(len(keys))]
        )
        mask = np.zeros(len(keys), bool)
        mask[
            indexed_keys.group_by(key_cols, use_threads=False).aggregate(
                [("row", "min")]
            )["row_min"]
        ] = True
        return pa.array(mask)

    return deliveries_df.filter(
        is_first_occurrence.asNondeterministic()(F.struct(*key_cols))
    )


def deduplicate_deliveries(
    deliveries_df: DataFrame, memory_seconds: int | None = None
) -> DataFrame:
    """Deduplicate a topic's stream by message ID, publish time and payload.

    The state stores a hash of each payload rather than its bytes. By default it never expires, so duplicates
    are detected however late they arrive; ``memory_seconds`` sets a TTL measured from ``received_ts``.
    """
    key_cols = ["message_id", "publish_ts", "_digest"]
    hashed_df = _deduplicate_within_partitions(
        deliveries_df.withColumn("_digest", F.unhex(F.sha2("value", 256))), key_cols
    )
    if memory_seconds is None:
        return hashed_df.dropDuplicates(key_cols).drop("_digest")
    watermarked_df = hashed_df.withWatermark("received_ts", f"{memory_seconds} seconds")
    return watermarked_df.dropDuplicatesWithinWatermark(key_cols).drop("_digest")


def start_deduplication(
    streams: Mapping[str, DataFrame],
    output_topics: Topics,
    settings: StreamSettings,
    memory_seconds: int | None = None,
) -> list[StreamingQuery]:
    """Start one query per side that writes deduplicated messages to an output topic for the matcher."""
    return [
        start_parquet_sink(
            deduplicate_deliveries(streams[side], memory_seconds).select(
                ENVELOPE.names
            ),
            path,
            settings.part(side),
        )
        for side, path in output_topics.by_side.items()
    ]
