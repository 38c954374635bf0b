"""The time-based train/test split used to evaluate all predictive models."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidmatch.functions.clock import SECONDS_PER_DAY, period_index, period_start


@dataclass(frozen=True)
class Holdout:
    """A test period starting at ``first_day`` (days since the epoch). Models train only on earlier data."""

    first_day: int
    days: int = 7

    @classmethod
    def last_days_of(cls, calls: DataFrame, days: int = 7) -> "Holdout":
        """Return a holdout of ``days`` UTC days, ending on the day of the latest call."""
        last_day = (
            calls.agg(period_index(F.max("created_ts"), SECONDS_PER_DAY)).first()[0]
            or 0
        )
        return cls(last_day - days + 1, days)

    @property
    def start(self) -> Column:
        return period_start(F.lit(self.first_day).cast("long"), SECONDS_PER_DAY)
