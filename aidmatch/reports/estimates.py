"""Approximate aggregates from mergeable sketches, whose size is independent of the number of people or messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidmatch.functions.clock import MICROS_PER_SECOND, micros_between, utc_day
from aidmatch.functions.text import is_filled
from aidmatch.operators import membership
from aidmatch.operators.frames import union_by_name

# Maximum expected latency between publishing a message and a subscriber receiving it.
DELIVERY_DEADLINE_SECONDS = 60


def people_counts(records: DataFrame, precision: int = 13) -> DataFrame:
    """Count records and estimate distinct phones per side: by city and day, by city, by day and overall.

    One HyperLogLog sketch is built per city and day (standard error 1.2% at the default ``precision``);
    the coarser grains merge those sketches instead of rescanning the records.
    """
    by_city = F.grouping("city") == 0
    by_day = F.grouping("day") == 0
    grain = (
        F.when(by_city & by_day, "city_day")
        .when(by_city, "city")
        .when(by_day, "day")
        .otherwise("all")
    )
    return (
        records.filter(F.isnotnull("city") & is_filled("phone"))
        .groupBy("type", "city", utc_day("publish_ts").alias("day"))
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg("phone", precision).alias("phones"),
        )
        .groupingSets(
            [["type", "city", "day"], ["type", "city"], ["type", "day"], ["type"]],
            "type",
            "city",
            "day",
        )
        .agg(
            grain.alias("grain"),
            F.sum("records").alias("records"),
            F.hll_sketch_estimate(F.hll_union_agg("phones")).alias("people"),
        )
        .select("type", "grain", "city", "day", "records", "people")
    )


def delivery_delays(deliveries: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Count late deliveries and estimate latency percentiles per topic and day, with rank error 1/``accuracy``."""
    percentiles = (50, 95, 99)
    delay_seconds = micros_between("publish_ts", "received_ts") / MICROS_PER_SECOND
    quantiles = F.percentile_approx(
        delay_seconds, [percentile / 100 for percentile in percentiles], accuracy
    )
    return deliveries.groupBy("type", utc_day("publish_ts").alias("day")).agg(
        F.count("*").alias("deliveries"),
        F.count_if(delay_seconds > DELIVERY_DEADLINE_SECONDS).alias("over_deadline"),
        *(
            quantiles[index].alias(f"p{percentile}_seconds")
            for index, percentile in enumerate(percentiles)
        ),
    )


def frequent_phones(records: DataFrame, inverse_support: int = 1_000) -> DataFrame:
    """Find phones that send more than 1/``inverse_support`` of a topic's records, with estimated message counts.

    The frequent-items sketch never underestimates, and with ``10 * inverse_support`` counters it overestimates by
    less than half the threshold. No heavy hitter is missed, and no phone below half the threshold is reported.
    """
    top_phones = F.expr(
        f"approx_top_k(phone, {2 * inverse_support}, {10 * inverse_support})"
    )
    return (
        records.filter(is_filled("phone"))
        .groupBy("type")
        .agg(top_phones.alias("top"), F.count("*").alias("total"))
        .select("type", F.inline("top").alias("phone", "messages"), "total")
        .filter(F.col("messages") * inverse_support > F.col("total"))
    )


def build_known_phones_filter(matched: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Build a Bloom filter of all phones in the result tables, as a table of about four bytes per phone."""
    matched_phones = matched.select(
        F.explode(F.array("affected_phone", "volunteer_phone")).alias("phone")
    )
    return membership.build_bloom_filter(
        union_by_name(matched_phones, unmatched.select("phone")), "phone"
    )


def screen_searches(searches: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Count searches per phone and flag the phones that the Bloom filter might contain."""
    search_counts = (
        searches.filter(is_filled("phone"))
        .groupBy("phone")
        .agg(F.count("*").alias("searches"))
    )
    return membership.with_membership_flag(
        search_counts, "phone", bloom_filter, "maybe_known"
    )
