"""Order-dependent aggregates that avoid putting all rows of a key into one window partition.

Both bucket a key's rows by the ordering column and pre-aggregate the buckets, so rows only need to be
sorted within a bucket.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidmatch.functions.clock import period_index
from aidmatch.operators.frames import any_of, hint_sort_merge, union_by_name
from aidmatch.operators.skew import look_up
from aidmatch.sources.scratch import materialize


def cumulative_sums_as_of(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Add to each probe row the sums of ``sum_cols`` over its key's events at or before its timestamp.

    Both inputs must have the ``keys`` columns and a timestamp column ``at``.
    """
    time_keys = [*keys, "at"]
    aggs = [
        F.max("_asked").alias("_asked"),
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in sum_cols),
    ]
    timeline = union_by_name(
        events.select(*time_keys, *sum_cols),
        probes.select(*time_keys, F.lit(True).alias("_asked")),
    )
    timeline = materialize(
        timeline.groupBy(*time_keys)
        .agg(*aggs)
        .withColumn("_minute", period_index("at")),
        "moments",
    )

    prior_minutes_window = (
        Window.partitionBy(*keys)
        .orderBy("_minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_totals = (
        timeline.groupBy(*keys, "_minute")
        .agg(*aggs)
        .withColumns(
            {name: F.sum(name).over(prior_minutes_window) for name in sum_cols}
        )
        .filter("_asked")
        .drop("_asked")
    )
    # Opening totals have a null timestamp, so they sort first within their minute.
    running_window = Window.partitionBy("_minute", *keys).orderBy("at")
    totals = (
        union_by_name(timeline, opening_totals)
        .withColumns({name: F.sum(name).over(running_window) for name in sum_cols})
        .filter("_asked")
        .select(*time_keys, *sum_cols)
    )
    return look_up(probes, hint_sort_merge(totals), time_keys)


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    percentiles: Mapping[str, int],
    bucket_width: int,
) -> DataFrame:
    """Return each key's ``total`` row count and, for each named percentile p, the value at rank ceil(total*p/100).

    ``value`` must be an integer. A histogram locates the buckets containing the target ranks. Only those are
    then counted by value, and each has at most ``bucket_width`` distinct values.
    """
    bucket_keys = [*keys, "_bucket"]
    values = df.select(*keys, value.alias("_value")).withColumn(
        "_bucket", F.floor(F.col("_value") / bucket_width)
    )
    values = materialize(values, "values")
    ranks = {
        name: F.expr(f"(total * {percent} + 99) DIV 100")
        for name, percent in percentiles.items()
    }

    rows_before = F.col("_before")
    count = F.col("count")
    target_buckets = (
        values.groupBy(*bucket_keys)
        .count()
        .withColumn(
            "_before",
            F.sum(count).over(Window.partitionBy(*keys).orderBy("_bucket")) - count,
        )
        .withColumn("total", F.sum(count).over(Window.partitionBy(*keys)))
        .filter(
            any_of(
                rank.between(rows_before + 1, rows_before + count)
                for rank in ranks.values()
            )
        )
        .drop("count")
    )
    cumulative_count = rows_before + F.sum(count).over(
        Window.partitionBy(*bucket_keys).orderBy("_value")
    )
    return (
        look_up(values, target_buckets, bucket_keys)
        .groupBy(*bucket_keys, "_before", "total", "_value")
        .count()
        .withColumn("_reached", cumulative_count)
        .groupBy(*keys, "total")
        .agg(
            *(
                F.min(F.when(F.col("_reached") >= rank, F.col("_value"))).alias(name)
                for name, rank in ranks.items()
            )
        )
    )
