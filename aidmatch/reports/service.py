"""Service-level reports for the matcher: match rates, wait times, backlog and expiry reasons.

Inputs are parsed records. No report builds pairs, and most never join cohorts back to individual records.
"""

from collections.abc import Sequence
from itertools import product
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidmatch.functions.clock import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    period_index,
    period_start,
    utc_day,
)
from aidmatch.operators.frames import explode_rows, union_by_name, sum_if
from aidmatch.operators.matching import (
    COHORT_KEY,
    DEFAULT_RETRY_POLICY,
    RetryPolicy,
    aggregate_cohorts,
    fates,
    partner_count,
    resolve_cohorts,
    wait_window_columns,
    join_cohort_columns,
)
from aidmatch.operators.messages import has_complete_key, is_offer, is_request
from aidmatch.operators.ordered import exact_percentiles
from aidmatch.operators.skew import get_shuffle_partitions
from aidmatch.schemas import MATCH_KEY, OFFER, REQUEST

SWEPT_POLICIES = tuple(
    RetryPolicy(*params) for params in product((30, 60, 300), (1, 7, 15))
)
_POLICY_COLUMNS = ("window_seconds", "max_attempts")


def _arrival_day() -> Column:
    return utc_day(DEFAULT_RETRY_POLICY.start_of("arrival")).alias("day")


def record_fates(
    records: DataFrame, policy: RetryPolicy = DEFAULT_RETRY_POLICY
) -> DataFrame:
    """Return each record's outcome, the window it was resolved in, and its ``attempts`` and ``partners`` counts."""
    return fates(records, policy).select(
        "type",
        "message_id",
        *MATCH_KEY,
        F.when(F.col("matched"), "matched").otherwise("expired").alias("fate"),
        policy.start_of("settled").alias("window_start"),
        (F.col("settled") - F.col("arrival") + 1).alias("attempts"),
        partner_count().alias("partners"),
    )


def daily_match_rates(records: DataFrame) -> DataFrame:
    """Compute total matches, first-attempt matches and the match rate per publish day, side, city and necessity."""
    matched = F.col("matched")
    return (
        resolve_cohorts(aggregate_cohorts(records))
        .groupBy(_arrival_day(), "type", "city", "necessity")
        .agg(
            F.sum("records").alias("records"),
            sum_if(matched, "records").alias("matched"),
            sum_if(matched & (F.col("settled") == F.col("arrival")), "records").alias(
                "matched_at_once"
            ),
        )
        .withColumn("match_rate", matched / F.col("records"))
    )


def wait_percentiles(
    records: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact wait percentiles per city and necessity, from a request's publish time to its match window end."""
    matched_requests = fates(records, of=records.filter(is_request())).filter("matched")
    wait_micros = micros_between("publish_ts", DEFAULT_RETRY_POLICY.end_of("settled"))
    percentiles_by_name = {
        f"p{percentile}_seconds": percentile for percentile in percentiles
    }
    return exact_percentiles(
        matched_requests,
        ["city", "necessity"],
        wait_micros,
        percentiles_by_name,
        MICROS_PER_SECOND,
    ).select(
        "city",
        "necessity",
        F.col("total").alias("requests"),
        *(
            (F.col(name) / MICROS_PER_SECOND).alias(name)
            for name in percentiles_by_name
        ),
    )


def waiting_backlog(records: DataFrame) -> DataFrame:
    """Compute the peak backlog, the minute it occurred and the total wait time per side, city and hour.

    For each hour it spans, a cohort adds a positive delta to a running sum on entry and a negative delta on exit.
    """
    windows_per_hour = SECONDS_PER_HOUR // DEFAULT_RETRY_POLICY.window_seconds
    hour = F.col("hour")
    minute = F.col("minute")
    delta = F.col("change")
    hours_spanned = F.sequence(
        F.floor(F.col("arrival") / windows_per_hour),
        F.floor(F.col("settled") / windows_per_hour),
    )
    entry_event = {
        "minute": F.greatest("arrival", hour * windows_per_hour),
        "change": F.col("records"),
    }
    exit_event = {
        "minute": F.least(F.col("settled") + 1, (hour + 1) * windows_per_hour),
        "change": -F.col("records"),
    }
    minute_offset = minute - hour * windows_per_hour
    earliest_peak_key = F.col("waiting") * (windows_per_hour + 1) - minute_offset
    return (
        resolve_cohorts(aggregate_cohorts(records))
        .withColumn("hour", F.explode(hours_spanned))
        .select("type", "city", "hour", explode_rows(entry_event, exit_event))
        .withColumn(
            "waiting",
            F.sum(delta).over(
                Window.partitionBy("hour", "type", "city").orderBy(minute)
            ),
        )
        .groupBy("type", "city", "hour")
        .agg(
            F.max("waiting").alias("peak_waiting"),
            F.max_by(minute, earliest_peak_key).alias("minute"),
            F.sum(-delta * minute_offset).alias("record_minutes"),
        )
        .select(
            "type",
            "city",
            period_start(hour, SECONDS_PER_HOUR).alias("hour_start"),
            "peak_waiting",
            DEFAULT_RETRY_POLICY.start_of("minute").alias("peak_minute"),
            "record_minutes",
        )
    )


def largest_groups(records: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` match groups by pair count, breaking ties by earliest minute, then smallest match key."""
    sort_cols = [(-F.col("pairs")).alias("most_pairs_first"), "settled", *MATCH_KEY]
    sorted_groups = F.sort_array(
        F.collect_list(F.struct(*sort_cols, "requests", "offers", "pairs"))
    )
    return (
        resolve_cohorts(aggregate_cohorts(records.filter(has_complete_key())))
        .filter("matched")
        .groupBy(*MATCH_KEY, "settled")
        .agg(
            sum_if(is_request(), "records").alias("requests"),
            sum_if(is_offer(), "records").alias("offers"),
        )
        .withColumn("pairs", F.col("requests") * F.col("offers"))
        .orderBy(*sort_cols)
        .limit(top_n)
        .select(F.posexplode(sorted_groups).alias("before", "meeting"))
        .select((F.col("before") + 1).alias("place"), "meeting.*")
        .select(
            "place",
            DEFAULT_RETRY_POLICY.start_of("settled").alias("window_start"),
            *MATCH_KEY,
            "requests",
            "offers",
            "pairs",
        )
    )


def expiry_reasons(records: DataFrame) -> DataFrame:
    """Count expired requests per city and necessity by same-day offer availability: same slot, other slot or none."""
    has_slot_offers = F.col("offers") > 0
    has_day_offers = F.col("offers_of_day") > 0
    return (
        resolve_cohorts(aggregate_cohorts(records))
        .groupBy(*MATCH_KEY, _arrival_day())
        .agg(
            sum_if(is_request() & ~F.col("matched"), "records").alias("unmet"),
            sum_if(is_offer(), "records").alias("offers"),
        )
        .withColumn(
            "offers_of_day",
            F.sum("offers").over(Window.partitionBy("day", "city", "necessity")),
        )
        .filter(F.col("unmet") > 0)
        .groupBy("city", "necessity")
        .agg(
            F.sum("unmet").alias("expired"),
            sum_if(has_slot_offers, "unmet").alias("bad_timing"),
            sum_if(has_day_offers & ~has_slot_offers, "unmet").alias("other_slot"),
            sum_if(~has_day_offers, "unmet").alias("no_offer"),
        )
    )


def next_offer_after_expiry(
    records: DataFrame, policy: RetryPolicy = DEFAULT_RETRY_POLICY
) -> DataFrame:
    """Return each expired request with the first offer for its match key published after expiry, if any.

    No offer for that key can have arrived while the request waited, so this is also the first offer since its
    arrival. The as-of lookup therefore reduces to one more running minimum over the cohort timeline.
    """
    first_offer = F.min(F.when(is_offer(), F.struct("publish_ts", "message_id"))).alias(
        "offer"
    )
    arrival_desc_window = Window.partitionBy(*MATCH_KEY).orderBy(F.desc("arrival"))
    expired_cohorts = (
        resolve_cohorts(aggregate_cohorts(records, policy, [first_offer]))
        .withColumn("offer", F.min("offer").over(arrival_desc_window))
        .filter(is_request() & ~F.col("matched"))
        .select(*COHORT_KEY, "offer")
    )
    return join_cohort_columns(
        records.filter(is_request()), expired_cohorts, policy
    ).select(
        F.col("message_id").alias("request_message_id"),
        *MATCH_KEY,
        policy.end_of("deadline").alias("expired_ts"),
        F.col("offer.message_id").alias("offer_message_id"),
        F.col("offer.publish_ts").alias("offer_ts"),
    )


def _explode_policies(policies: Sequence[RetryPolicy]) -> Column:
    """Return a generator column that emits one row per distinct policy."""
    structs_sql = ", ".join(
        f"({policy.window_seconds}, {policy.max_attempts})"
        for policy in dict.fromkeys(policies)
    )
    return F.expr(f"inline(array({structs_sql}))").alias(*_POLICY_COLUMNS)


def _group_policies(policies: Sequence[RetryPolicy]) -> list[list[RetryPolicy]]:
    """Group distinct policies so that no group produces more windows than the shortest-window policy alone."""
    min_window_seconds = min(policy.window_seconds for policy in policies)
    groups = [[]]
    for policy in sorted(
        set(policies), key=lambda p: (p.max_attempts, p.window_seconds)
    ):
        if (
            sum(min_window_seconds / p.window_seconds for p in (*groups[-1], policy))
            > 1
        ):
            groups.append([])
        groups[-1].append(policy)
    return groups


def _resolve_cohorts_per_policy(
    record_counts: DataFrame, policies: Sequence[RetryPolicy]
) -> DataFrame:
    """Resolve cohorts under each policy. No further shuffle is needed if the counts are partitioned by match key."""
    cohorts = (
        record_counts.select("*", _explode_policies(policies))
        .withColumns(wait_window_columns(*map(F.col, _POLICY_COLUMNS)))
        .groupBy(*_POLICY_COLUMNS, *COHORT_KEY)
        .agg(F.sum("count").alias("records"))
    )
    return resolve_cohorts(cohorts, (*MATCH_KEY, *_POLICY_COLUMNS))


def policy_sweep(
    records: DataFrame, policies: Sequence[RetryPolicy] = SWEPT_POLICIES
) -> DataFrame:
    """Count pairs, matched records and expired records under each policy.

    Records are scanned and counted once, in windows sized to the GCD of all policy windows. The counts are shuffled
    by match key once, and only then replicated per policy. Each policy group reads the shuffle output in separate
    tasks, so that the replicas of a hot key do not all land in one task. The partition count is explicit because
    adaptive query execution would size the tasks by their rows before replication.

    The shuffle output is read several times, so it encodes the side as a boolean and the time as a window index.
    """
    grain_seconds = gcd(*(policy.window_seconds for policy in policies))
    record_counts = (
        records.withColumns(
            {
                "_request": is_request(),
                "_window": period_index("publish_ts", grain_seconds),
            }
        )
        .groupBy("_window", "_request", "processed", *MATCH_KEY)
        .count()
        .repartition(get_shuffle_partitions(records), *MATCH_KEY)
        .withColumn(
            "type", F.when(F.col("_request"), REQUEST).when(~F.col("_request"), OFFER)
        )
        .withColumn("publish_ts", period_start(F.col("_window"), grain_seconds))
    )
    resolved_cohorts = (
        _resolve_cohorts_per_policy(record_counts, group)
        for group in _group_policies(policies)
    )
    policy_placeholders = records.sparkSession.range(1, numPartitions=1).select(
        _explode_policies(policies)
    )
    matched = F.col("matched")
    return (
        union_by_name(*resolved_cohorts, policy_placeholders)
        .groupBy(*_POLICY_COLUMNS)
        .agg(
            sum_if(is_request(), F.col("records") * F.col("offers")).alias("pairs"),
            sum_if(matched & is_request(), "records").alias("matched_requests"),
            sum_if(matched & is_offer(), "records").alias("matched_offers"),
            sum_if(~matched & is_request(), "records").alias("expired_requests"),
            sum_if(~matched & is_offer(), "records").alias("expired_offers"),
        )
    )
