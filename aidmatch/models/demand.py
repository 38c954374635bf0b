"""Forecast daily requests per city as an exponentially weighted level times a weekday factor shared by all cities.

Local spikes are poor predictors of the next week, so daily counts are capped relative to the city's baseline.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidmatch.functions.clock import SECONDS_PER_DAY, period_index
from aidmatch.models.holdout import Holdout
from aidmatch.sources.scratch import materialize

_DAYS_PER_WEEK = 7


def forecast(
    calls: DataFrame, holdout: Holdout, half_life_days: float = 14.0
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` call counts for each test day and each city in the training period.

    To forecast future days instead of backtesting, pass a holdout that starts after the last call.
    """
    daily_counts = calls.filter(F.isnotnull("city")).groupBy(
        "city", period_index("created_ts", SECONDS_PER_DAY).cast("int").alias("day")
    )
    daily_counts = materialize(daily_counts.agg(F.count("*").alias("actual")), "daily")
    age_days = holdout.first_day - 1 - F.col("day")
    history = daily_counts.filter(age_days >= 0)

    # Days without calls have no row but count as zeros, so the weights are summed over all calendar days.
    decay = 0.5 ** (1 / half_life_days)
    history_days = 1 + (history.agg(F.max(age_days)).first()[0] or 0)
    weekday_weights = [
        sum(decay**n for n in range(weekday, history_days, _DAYS_PER_WEEK))
        for weekday in range(_DAYS_PER_WEEK)
    ]

    def apply_decay_weight(count: Column) -> Column:
        return count * F.pow(F.lit(decay), age_days) / sum(weekday_weights)

    baseline = F.sum(apply_decay_weight(F.col("actual"))).over(
        Window.partitionBy("city")
    )
    capped_history = history.withColumn(
        "part",
        apply_decay_weight(F.least("actual", 2 * baseline + 3 * F.sqrt(baseline) + 1)),
    )
    weekday_totals = dict(
        capped_history.groupBy(age_days % _DAYS_PER_WEEK).sum("part").collect()
    )

    def compute_weekday_factor(weekday: int) -> float:
        """Return the observed weekday factor shrunk halfway towards 1, since the history spans only a few weeks."""
        if not weekday_totals or not weekday_weights[weekday]:
            return 1.0
        expected = (
            sum(weekday_totals.values())
            * weekday_weights[weekday]
            / sum(weekday_weights)
        )
        return (
            (1 + weekday_totals.get(weekday, 0.0) / expected) / 2 if expected else 1.0
        )

    weekday_factor = F.get(
        F.lit([compute_weekday_factor(weekday) for weekday in range(_DAYS_PER_WEEK)]),
        F.pmod(age_days, _DAYS_PER_WEEK),
    )
    test_days = F.sequence(
        F.lit(holdout.first_day), F.lit(holdout.first_day + holdout.days - 1)
    )
    return (
        capped_history.groupBy("city")
        .agg(F.sum("part").alias("level"))
        .withColumn("day", F.explode(test_days))
        .join(daily_counts, ["city", "day"], "left")
        .withColumn("forecast", F.col("level") * weekday_factor)
        .select(
            "city",
            F.date_from_unix_date("day").alias("day"),
            F.coalesce("actual", F.lit(0)).alias("actual"),
            "forecast",
        )
    )
