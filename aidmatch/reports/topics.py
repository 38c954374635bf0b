"""Topic health reports: payload profiling and late-arriving data. Inputs are deliveries tagged with their side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aidmatch.functions import strict_json
from aidmatch.functions.clock import SECONDS_PER_MINUTE, period_index
from aidmatch.operators.frames import with_columns_evaluated_once
from aidmatch.operators.skew import look_up


def field_profile(deliveries: DataFrame) -> DataFrame:
    """Report message counts and first/last seen times per top-level field and JSON type, including unusable messages."""
    text = F.col("text")
    decoded = deliveries.select(
        "type", "publish_ts", strict_json.decode_utf8(F.col("value")).alias("text")
    )
    return (
        with_columns_evaluated_once(
            decoded,
            fields=strict_json.parse_tagged_fields(text),
            one_value=strict_json.is_single_json_value(text),
        )
        .filter(F.coalesce("one_value", F.lit(True)))
        .select(
            "type",
            "publish_ts",
            F.inline(strict_json.infer_field_types(F.col("fields"))),
        )
        .groupBy("type", "field", "kind")
        .agg(
            F.count("*").alias("messages"),
            F.min("publish_ts").alias("first_ts"),
            F.max("publish_ts").alias("last_ts"),
        )
    )


def watermark_losses(
    deliveries: DataFrame, delay_minutes: Sequence[int] = (0, 1, 10, 60)
) -> DataFrame:
    """Count the deliveries that each watermark delay would drop, per topic.

    A delivery is dropped if one received earlier was published at least the delay after the end of its publish
    minute. This needs no global sort of the topic: a minute closes on the first receipt from any sufficiently
    later minute, which can be computed from a table with one row per minute.
    """
    receipts = deliveries.select(
        "type", period_index("publish_ts").alias("minute"), "received_ts"
    )
    minute_desc_window = Window.partitionBy("type").orderBy(F.desc("minute"))
    close_time_cols = {
        f"closes_{delay}": F.min("first_receipt").over(
            minute_desc_window.rangeBetween(Window.unboundedPreceding, -1 - delay)
        )
        for delay in delay_minutes
    }
    close_times = (
        receipts.groupBy("type", "minute")
        .agg(F.min("received_ts").alias("first_receipt"))
        .withColumns(close_time_cols)
    )
    loss_structs = (
        F.struct(
            F.lit(delay * SECONDS_PER_MINUTE).alias("delay_seconds"),
            F.count("*").alias("total_rows"),
            F.count_if(F.col("received_ts") > F.col(f"closes_{delay}")).alias(
                "lost_rows"
            ),
        )
        for delay in delay_minutes
    )
    topic_losses = (
        look_up(receipts, close_times, ["minute", "type"])
        .groupBy("type")
        .agg(F.array(*loss_structs).alias("losses"))
    )
    return topic_losses.select("type", F.inline("losses"))
