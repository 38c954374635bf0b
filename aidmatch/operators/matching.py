"""Match requests to offers over whole tables without iteration.

A record waits for ``max(1, max_attempts - processed)`` windows, from the one it was published in
(``arrival``) to its last (``deadline``). Whenever requests and offers of one key wait in the same window
(a *match window*), all of them are paired and removed. A record with no match window expires at its deadline.

Records with the same key, side, arrival and deadline have the same outcome, so the rule is evaluated on
these *cohorts*. A key has only a few cohorts per window regardless of its record count, so hot keys do
not cause skew: a key's partition grows with the time range rather than with data volume.

Resolved cohorts and records have these additional columns:

- ``matched``: whether they were matched;
- ``settled``: the window in which they matched or expired;
- ``requests`` and ``offers``: the size of each side of their match group, both 0 if they expired.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aidmatch.functions.clock import (
    SECONDS_PER_MINUTE,
    period_end,
    period_index,
    period_start,
)
from aidmatch.operators.frames import built_once, hint_sort_merge, sum_if
from aidmatch.operators.messages import is_offer, is_request
from aidmatch.operators.skew import HotKeys, find_hot_keys_from_counts, look_up
from aidmatch.schemas import MATCH_KEY
from aidmatch.sources.scratch import materialize

_WAIT_COLUMNS = ("arrival", "deadline", "type")
COHORT_KEY = (*_WAIT_COLUMNS, *MATCH_KEY)
OUTCOME_COLUMNS = ("matched", "settled", "requests", "offers")

# Materializes an intermediate DataFrame under a label and returns it.
MaterializeFn = Callable[[DataFrame, str], DataFrame]

# A negative ``processed`` count extends the wait, so cap deadlines near the maximum supported date.
_MAX_EPOCH_SECONDS = int(datetime(9999, 1, 1, tzinfo=UTC).timestamp())


@dataclass(frozen=True)
class RetryPolicy:
    """The window duration and the maximum number of match attempts, one per window, for a new record."""

    window_seconds: int = SECONDS_PER_MINUTE
    max_attempts: int = 7

    def __post_init__(self):
        if self.window_seconds < 1 or self.max_attempts < 1:
            raise ValueError("window_seconds and max_attempts must be at least 1")

    def arrival(self) -> Column:
        """Return the window index of a record's ``publish_ts``."""
        return period_index("publish_ts", self.window_seconds)

    def start_of(self, window: str) -> Column:
        return period_start(F.col(window), self.window_seconds)

    def end_of(self, window: str) -> Column:
        return period_end(F.col(window), self.window_seconds)


DEFAULT_RETRY_POLICY = RetryPolicy()


def partner_count() -> Column:
    """Return the number of records that a resolved record was paired with."""
    return F.when(is_request(), F.col("offers")).otherwise(F.col("requests"))


def wait_window_columns(
    window_seconds: Column, max_attempts: Column
) -> dict[str, Column]:
    """Return the first and last window in which a record can match, given its previous attempts."""
    arrival = period_index("publish_ts", window_seconds)
    max_window = F.floor(_MAX_EPOCH_SECONDS / window_seconds)
    retries = F.greatest(
        max_attempts - 1 - F.greatest("processed", -max_window), F.lit(0)
    )
    return {
        "arrival": arrival,
        "deadline": F.greatest(arrival, F.least(arrival + retries, max_window)),
    }


def with_wait_windows(
    records: DataFrame, policy: RetryPolicy = DEFAULT_RETRY_POLICY
) -> DataFrame:
    """Add each record's ``arrival`` and ``deadline``."""
    return records.withColumns(
        wait_window_columns(F.lit(policy.window_seconds), F.lit(policy.max_attempts))
    )


def aggregate_cohorts(
    records: DataFrame,
    policy: RetryPolicy = DEFAULT_RETRY_POLICY,
    extra: Sequence[Column] = (),
    key: tuple[str, ...] = MATCH_KEY,
) -> DataFrame:
    """Return one row per cohort, with its ``records`` count and any ``extra`` aggregates."""
    return (
        with_wait_windows(records, policy)
        .groupBy(*_WAIT_COLUMNS, *key)
        .agg(F.count("*").alias("records"), *extra)
    )


@built_once
def _match_window_steps(key: tuple[str, ...]) -> list[dict[str, Column]]:
    """Return the ``withColumns`` steps that derive ``_meets``: whether a cohort arrives in a match window.

    A window in which both sides arrive always matches. A key's other windows form *turns*, runs of arrivals from
    one side. Only a turn's first window can match, and only with records of the previous turn:

    - if a record that arrived after that turn's first window is still waiting, it matches;
    - if no record of that turn could still be waiting, it does not;
    - otherwise it matches if and only if that turn's first window did not, as a match would consume its records.

    Turns alternate between the sides, so across consecutive turns in the third case it is always the same side
    whose first windows match. The last turn decided by one of the first two cases determines which side.
    """
    key_window = Window.partitionBy(*key).orderBy("arrival")
    cumulative_frame = key_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_frame = key_window.rangeBetween(Window.unboundedPreceding, -1)
    arrival = F.col("arrival")
    min_long = F.lit(-(2**63))

    def latest_arrival(side: Column, frame: WindowSpec) -> Column:
        return F.coalesce(F.max(F.when(side, arrival)).over(frame), min_long)

    def any_unexpired(condition: Column) -> Column:
        """Check whether the latest preceding turn has an unexpired cohort that satisfies ``condition``."""
        latest_expiry = F.max(
            F.struct("_turn", F.when(condition, F.col("deadline")).alias("deadline"))
        ).over(preceding_frame)
        return F.coalesce(latest_expiry["deadline"] >= arrival, F.lit(False))

    # A turn's id is the other side's latest arrival; a two-sided window uses its own index.
    turn_id = F.least(
        latest_arrival(is_request(), cumulative_frame),
        latest_arrival(is_offer(), cumulative_frame),
    )
    previous_same_side = F.when(
        is_request(), latest_arrival(is_request(), preceding_frame)
    ).otherwise(latest_arrival(is_offer(), preceding_frame))
    is_two_sided = F.col("_turn") == arrival
    is_turn_start = F.col("_own_previous") <= F.col("_turn")
    requests_match = F.when(any_unexpired(~is_turn_start), is_request()).when(
        ~any_unexpired(~is_two_sided), is_offer()
    )
    own_side_matches = (
        F.last("_requests_meet", ignorenulls=True).over(cumulative_frame)
        == is_request()
    )
    return [
        {"_turn": turn_id, "_own_previous": previous_same_side},
        {"_requests_meet": F.when(is_turn_start, requests_match)},
        {"_meets": is_two_sided | (is_turn_start & own_side_matches)},
    ]


@built_once
def _outcome_steps(key: tuple[str, ...]) -> list[dict[str, Column]]:
    """Return the ``withColumns`` steps that derive the outcome columns from ``_meets``."""
    key_window = Window.partitionBy(*key).orderBy("arrival")
    group_window = Window.partitionBy(*key, "_next_meeting")
    next_match = F.expr("lead(CASE WHEN _meets THEN arrival END) IGNORE NULLS").over(
        key_window
    )
    matched = F.col("matched")

    def group_size(side: Column) -> Column:
        return F.when(
            matched, sum_if(matched & side, "records").over(group_window)
        ).otherwise(0)

    return [
        {
            "_next_meeting": F.when(F.col("_meets"), F.col("arrival")).otherwise(
                next_match
            )
        },
        {
            "matched": F.coalesce(
                F.col("_next_meeting") <= F.col("deadline"), F.lit(False)
            ),
            "settled": F.least("_next_meeting", "deadline"),
        },
        {"requests": group_size(is_request()), "offers": group_size(is_offer())},
    ]


def resolve_cohorts(
    cohorts: DataFrame,
    key: tuple[str, ...] = MATCH_KEY,
    expired_if: Column | None = None,
) -> DataFrame:
    """Add each cohort's outcome: it matches in its key's next match window, unless it expires first.

    With ``expired_if``, an expired cohort is returned only if it satisfies that condition.
    """
    *steps, group_sizes = _match_window_steps(key) + _outcome_steps(key)
    resolved = reduce(lambda df, step: df.withColumns(step), steps, cohorts)
    filtered = (
        resolved
        if expired_if is None
        else resolved.filter(F.col("matched") | expired_if)
    )
    return filtered.withColumns(group_sizes).select(*cohorts.columns, *OUTCOME_COLUMNS)


def join_cohort_columns(
    records: DataFrame,
    cohorts: DataFrame,
    policy: RetryPolicy = DEFAULT_RETRY_POLICY,
    hot_keys: HotKeys | None = None,
    how: str = "inner",
    key: tuple[str, ...] = MATCH_KEY,
) -> DataFrame:
    """Join records to their cohort's columns. A ``left`` join also keeps records outside the given cohorts.

    The join key includes the window, which distributes a skewed match key across the cluster. ``hot_keys``
    within a single window are salted.
    """
    return look_up(
        with_wait_windows(records, policy),
        hint_sort_merge(cohorts),
        (*_WAIT_COLUMNS, *key),
        how,
        hot_keys,
    )


@built_once
def _composite_key() -> Column:
    """Encode the match key as one string, which is cheaper to sort and compare. Field lengths prevent collisions."""
    lengths = (
        F.coalesce(F.octet_length(field), F.lit(-1)).cast("string")
        for field in MATCH_KEY
    )
    return F.concat_ws(",", *MATCH_KEY, *lengths)


def fates(
    records: DataFrame,
    policy: RetryPolicy = DEFAULT_RETRY_POLICY,
    keep: MaterializeFn = materialize,
    of: DataFrame | None = None,
) -> DataFrame:
    """Return all records, or only the subset passed as ``of``, with their wait window and outcome columns.

    ``records`` is read twice, so materialize it first if it is expensive to compute.
    """
    key = ("_key",)
    all_records, target_records = (
        df.withColumn("_key", _composite_key())
        for df in (records, records if of is None else of)
    )
    # An unmatched record expires at its own deadline, so its cohort is only needed for hot key detection.
    resolved = keep(
        resolve_cohorts(
            aggregate_cohorts(all_records, policy, key=key),
            key,
            expired_if=F.col("records") > 1,
        ),
        "cohorts",
    )
    hot_keys = find_hot_keys_from_counts(resolved, (*_WAIT_COLUMNS, *key), "records")
    joined = join_cohort_columns(
        target_records,
        resolved.filter("matched").drop("records"),
        policy,
        hot_keys,
        "left",
        key,
    )
    expired_defaults = {
        "matched": F.lit(False),
        "settled": F.col("deadline"),
        "requests": F.lit(0),
        "offers": F.lit(0),
    }
    return joined.withColumns(
        {name: F.coalesce(name, default) for name, default in expired_defaults.items()}
    ).drop(*key)


def first_attempt(
    records: DataFrame,
    policy: RetryPolicy = DEFAULT_RETRY_POLICY,
    keep: MaterializeFn = materialize,
) -> DataFrame:
    """Like ``fates``, but match each record in its arrival window only, regardless of its ``processed`` count."""
    windowed = records.withColumn("arrival", policy.arrival())
    group_key = ("arrival", *MATCH_KEY)
    side_counts = F.count_if(is_request()).alias("requests"), F.count_if(
        is_offer()
    ).alias("offers")
    groups = keep(
        windowed.groupBy(*group_key).agg(*side_counts, F.count("*").alias("records")),
        "groups",
    )
    matched_groups = groups.filter(
        (F.col("requests") > 0) & (F.col("offers") > 0)
    ).drop("records")
    return (
        look_up(
            windowed,
            hint_sort_merge(matched_groups),
            group_key,
            "left",
            find_hot_keys_from_counts(groups, group_key, "records"),
        )
        .withColumns({"matched": F.isnotnull("requests"), "settled": F.col("arrival")})
        .fillna(0, ["requests", "offers"])
    )
