"""Ingestion jobs for the two producers (web form and call desks), with previews of each transformation step."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aidmatch.functions import clock, phones, text
from aidmatch.jobs import publishing
from aidmatch.jobs.replay import replay
from aidmatch.operators import calls, messages, registrations
from aidmatch.operators.frames import union_by_name
from aidmatch.operators.matching import DEFAULT_RETRY_POLICY, partner_count
from aidmatch.reports.alerts import located_alerts
from aidmatch.schemas import ENVELOPE
from aidmatch.sources.folder import DataFolder
from aidmatch.sources.scratch import new_scratch_path
from aidmatch.sources.tables import read_table, read_unmatched
from aidmatch.sources.topics import Topics
from aidmatch.streaming.intake import start_form_intake
from aidmatch.streaming.runtime import StreamSettings, await_queries


def _validate_registrations(data: DataFolder) -> DataFrame:
    return registrations.validate(
        data["registrations"], data["cities"], data["need_labels"]
    )


def _publish_calls(data: DataFolder) -> Topics:
    topics = Topics.under(new_scratch_path(data.spark, "topics"))
    publishing.publish_request_calls(
        data["feed_requests"], data["cities"], topics.requests
    )
    publishing.publish_offer_calls(data["feed_offers"], topics.offers)
    return topics


def _select_from_call_logs(data: DataFolder, *columns: Column | str) -> DataFrame:
    return calls.union_call_logs(data["feed_requests"], data["feed_offers"]).select(
        "type", "entry_id", *columns
    )


def validate_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each form submission's validation result and rejection reason, if any."""
    return _validate_registrations(DataFolder(spark, data_dir)).select(
        "registration_id", F.isnull("reject_reason").alias("accepted"), "reject_reason"
    )


def publish_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream registrations through the form intake job and return the messages in both topics."""
    data = DataFolder(spark, data_dir)
    base_dir = new_scratch_path(spark, "form")
    topics = Topics.under(base_dir)
    settings = StreamSettings(f"{base_dir}/checkpoint")
    await_queries(
        start_form_intake(
            data.stream("registrations"),
            data["cities"],
            data["need_labels"],
            topics,
            f"{base_dir}/rejected",
            settings,
        )
    )
    leading_cols = [
        F.col("message_id").alias("registration_id"),
        F.col("type").alias("topic"),
    ]
    return calls.parse_published_messages(
        topics.read(spark), leading_cols, registrations.MESSAGE_FIELDS
    )


def publish_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the request call log and return the messages in the request topic."""
    data = DataFolder(spark, data_dir)
    topic_path = new_scratch_path(spark, "requests")
    publishing.publish_request_calls(data["feed_requests"], data["cities"], topic_path)
    return calls.parse_published_messages(
        read_table(spark, topic_path, ENVELOPE),
        [F.col("message_id").alias("request_id")],
        calls.REQUEST_FIELDS,
    )


def publish_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the offer call log and return the messages in the offer topic."""
    topic_path = new_scratch_path(spark, "offers")
    publishing.publish_offer_calls(
        DataFolder(spark, data_dir)["feed_offers"], topic_path
    )
    return calls.parse_published_messages(
        read_table(spark, topic_path, ENVELOPE),
        [F.col("message_id").alias("offer_id")],
        calls.OFFER_FIELDS,
    )


def message_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both call logs and return each envelope with a validity flag from the matcher's parser."""
    decoded = messages.decode(
        _publish_calls(DataFolder(spark, data_dir)).read(spark), ()
    )
    return decoded.select(
        "type",
        "message_id",
        "routing_key",
        "publish_ts",
        F.isnull("reason").alias("valid"),
    )


def form_to_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, publish and match all registrations, write the results, and return each final status."""
    data = DataFolder(spark, data_dir)
    base_dir = new_scratch_path(spark, "form")
    topics = Topics.under(base_dir)
    publishing.publish_registrations(
        data["registrations"],
        data["cities"],
        data["need_labels"],
        topics,
        f"{base_dir}/rejected",
    )
    outcomes = spark.read.parquet(
        replay(spark, topics, f"{base_dir}/results", with_log=False).path("records")
    ).select(
        F.col("message_id").alias("registration_id"),
        F.when(F.col("matched"), "matched").otherwise("expired").alias("status"),
        DEFAULT_RETRY_POLICY.start_of("settled").alias("window_start"),
        partner_count().alias("partners"),
    )
    rejected = spark.read.parquet(f"{base_dir}/rejected")
    return union_by_name(
        outcomes,
        rejected.select(
            "registration_id",
            F.lit("rejected").alias("status"),
            F.lit(0).alias("partners"),
        ),
    )


def feed_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and match both call logs, write the results, and return the map alerts."""
    run = replay(
        spark,
        _publish_calls(DataFolder(spark, data_dir)),
        new_scratch_path(spark, "results"),
        with_log=False,
    )
    return located_alerts(read_unmatched(spark, run.path("unmatched")))


def encode_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven message fields of each accepted registration, without publishing."""
    return registrations.encode(
        _validate_registrations(DataFolder(spark, data_dir))
    ).select("registration_id", *registrations.MESSAGE_FIELDS)


def route_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destination topic of each accepted registration."""
    return registrations.encode(
        _validate_registrations(DataFolder(spark, data_dir))
    ).select("registration_id", "topic")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registration's cleaned name, phone and message."""
    clean_cols = registrations.cleaned_text_columns()
    return (
        DataFolder(spark, data_dir)["registrations"]
        .withColumns(clean_cols)
        .select("registration_id", *clean_cols)
    )


def lowercase_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registration's city (case preserved) and lowercased time slot."""
    return DataFolder(spark, data_dir)["registrations"].select(
        "registration_id",
        "city",
        registrations.normalized_slot().alias("disponibility"),
    )


def map_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each registration's category label to its code, or null if the label is not a form option."""
    data = DataFolder(spark, data_dir)
    mapped = registrations.with_category_code(
        data["registrations"], data["need_labels"]
    )
    return mapped.select("registration_id", "category", "category_code")


def map_necessity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each registration's (category, necessity) pair to a necessity code, or null if it is not a form option."""
    return _validate_registrations(DataFolder(spark, data_dir)).select(
        "registration_id", "category", "necessity", "necessity_code"
    )


def shape_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve message fields of each logged request, without publishing."""
    data = DataFolder(spark, data_dir)
    return calls.request_messages(data["feed_requests"], data["cities"]).select(
        "request_id", *calls.REQUEST_FIELDS
    )


def shape_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten message fields of each logged offer, without publishing."""
    return calls.offer_messages(DataFolder(spark, data_dir)["feed_offers"]).select(
        "offer_id", *calls.OFFER_FIELDS
    )


def fold_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each caller's name before and after accent folding."""
    return _select_from_call_logs(
        DataFolder(spark, data_dir), "name", text.fold_accents("name").alias("folded")
    )


def format_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's timestamp, both raw and in message format."""
    return _select_from_call_logs(
        DataFolder(spark, data_dir),
        "created_ts",
        clock.format_timestamp("created_ts").alias("timestamp"),
    )


def format_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each caller's ID and phone number in message format."""
    return _select_from_call_logs(
        DataFolder(spark, data_dir),
        "person_id",
        phones.format_phone(F.col("phone_number")).alias("phone"),
    )
