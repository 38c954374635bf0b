"""Publish stored registrations and logged calls to the topics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidmatch.operators import calls
from aidmatch.operators.registrations import encode, rejected, validate
from aidmatch.schemas import SIDES
from aidmatch.sources.topics import Topics, publish, to_envelopes


def route_registrations(
    registrations_df: DataFrame, cities_df: DataFrame, need_labels_df: DataFrame
) -> dict[str, DataFrame]:
    """Split registrations into message envelopes for each side's topic, with invalid rows under ``rejected``."""
    validated_df = validate(registrations_df, cities_df, need_labels_df)
    accepted_df = encode(validated_df)
    routes = {
        side: to_envelopes(
            accepted_df.filter(F.col("topic") == side),
            "registration_id",
            "submitted_ts",
        )
        for side in SIDES
    }
    return routes | {"rejected": rejected(validated_df)}


def publish_registrations(
    registrations_df: DataFrame,
    cities_df: DataFrame,
    need_labels_df: DataFrame,
    topics: Topics,
    rejected_path: str,
) -> None:
    """Append valid registrations to their topic, and invalid ones to ``rejected_path`` with a rejection reason."""
    routes = route_registrations(registrations_df, cities_df, need_labels_df)
    for side, topic in topics.by_side.items():
        publish(routes[side], topic)
    routes["rejected"].write.mode("append").parquet(rejected_path)


def publish_request_calls(
    calls_df: DataFrame, cities_df: DataFrame, topic: str
) -> None:
    """Publish one message per request call, using the log entry's ID and the call timestamp."""
    publish(
        to_envelopes(
            calls.request_messages(calls_df, cities_df), "request_id", "created_ts"
        ),
        topic,
    )


def publish_offer_calls(calls_df: DataFrame, topic: str) -> None:
    """Publish one message per offer call, using the log entry's ID and the call timestamp."""
    publish(
        to_envelopes(calls.offer_messages(calls_df), "offer_id", "created_ts"), topic
    )
