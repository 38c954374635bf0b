"""Kafka source for the streaming jobs. Requires Spark's Kafka connector on the classpath."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidmatch.schemas import OFFER, REQUEST
from aidmatch.sources.topics import require_settings, tag_side

_OFFSET_BITS = 48


def kafka_to_envelopes(records: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the envelope schema, packing the partition and offset into the message id."""
    return records.select(
        (
            F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col("offset")
        ).alias("message_id"),
        F.col("key").cast("string").alias("routing_key"),
        F.col("timestamp").alias("publish_ts"),
        F.current_timestamp().alias("received_ts"),
        "value",
    )


def stream_kafka(
    spark: SparkSession,
    servers: str,
    request_topic: str,
    offer_topic: str,
    options: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Return one stream of tagged deliveries per side, like ``Topics.stream``. ``options`` are passed to the connector."""
    require_settings(servers=servers, requests=request_topic, offers=offer_topic)
    kafka_options = {
        "kafka.bootstrap.servers": servers,
        "startingOffsets": "earliest",
        **(options or {}),
    }
    return {
        side: tag_side(
            kafka_to_envelopes(
                spark.readStream.load(format="kafka", subscribe=topic, **kafka_options)
            ),
            side,
        )
        for side, topic in ((REQUEST, request_topic), (OFFER, offer_topic))
    }
