"""Phone lookups, for a single phone or an entire search log.

Phones are compared as exact strings unless stated otherwise. They are passed as values, never interpolated into SQL.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidmatch.functions.phones import national_number, usable_phone
from aidmatch.functions.text import is_filled
from aidmatch.operators.frames import explode_rows, union_by_name
from aidmatch.operators.matching import DEFAULT_RETRY_POLICY, RetryPolicy, fates
from aidmatch.operators.ordered import cumulative_sums_as_of
from aidmatch.operators.skew import look_up
from aidmatch.sources.scratch import materialize


def _phone_literal(phone: str) -> Column:
    if not phone:
        raise ValueError("a search needs a phone")
    return F.lit(phone)


def pairs_for_phone(matched: DataFrame, phone: str) -> DataFrame:
    """Return the pairs with ``phone`` on either side. The filter is pushed down to the Parquet scan."""
    phone_lit = _phone_literal(phone)
    return matched.filter(
        (F.col("affected_phone") == phone_lit) | (F.col("volunteer_phone") == phone_lit)
    )


def expired_for_phone(unmatched: DataFrame, phone: str) -> DataFrame:
    """Return the expired requests and offers for ``phone``."""
    return unmatched.filter(F.col("phone") == _phone_literal(phone))


def _searched_phones(searches: DataFrame) -> DataFrame:
    return searches.filter(is_filled("phone")).select("phone").distinct()


def _explode_pair_phones(key_func: Callable[[str], Column]) -> Column:
    """Explode a pair into one row per phone key. The volunteer's key is null if both keys are equal."""
    affected_key = key_func("affected_phone")
    volunteer_key = key_func("volunteer_phone")
    return F.explode(F.array(affected_key, F.nullif(volunteer_key, affected_key)))


def pairs_for_searches(searches: DataFrame, matched: DataFrame) -> DataFrame:
    """Return each distinct ``searched_phone`` with every stored pair it appears in."""
    pairs_by_phone = matched.select(
        _explode_pair_phones(F.col).alias("phone"), "*"
    ).filter(is_filled("phone"))
    searched_pairs = look_up(
        pairs_by_phone, _searched_phones(searches), ["phone"], "left_semi"
    )
    return searched_pairs.withColumnRenamed("phone", "searched_phone")


def expired_for_searches(searches: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Return the expired records for all searched phones."""
    return look_up(
        unmatched.filter(is_filled("phone")),
        _searched_phones(searches),
        ["phone"],
        "left_semi",
    )


def _with_result_counts(
    searches: DataFrame,
    join_key: str,
    matched: DataFrame,
    unmatched: DataFrame,
    key_func: Callable[[str], Column],
) -> DataFrame:
    """Add result counts to searches, pre-aggregated per phone to avoid join fan-out on hot keys such as help desks."""
    occurrences = union_by_name(
        matched.select(
            _explode_pair_phones(key_func).alias(join_key), F.lit(True).alias("paired")
        ),
        unmatched.select(
            key_func("phone").alias(join_key), F.lit(False).alias("paired")
        ),
    )
    has_key = F.isnotnull(join_key)
    counts = occurrences.groupBy(join_key).agg(
        F.count_if(has_key & F.col("paired")).alias("matched_rows"),
        F.count_if(has_key & ~F.col("paired")).alias("unmatched_rows"),
    )
    return look_up(searches, counts, [join_key], "left").fillna(
        0, ["matched_rows", "unmatched_rows"]
    )


def status_from_counts(matched_count: Column, unmatched_count: Column) -> Column:
    """Derive which result tables contain a phone from its row count in each."""
    return (
        F.when((matched_count > 0) & (unmatched_count > 0), "both")
        .when(matched_count > 0, "matched")
        .when(unmatched_count > 0, "unmatched")
        .otherwise("neither")
    )


def phone_status(
    searches: DataFrame, matched: DataFrame, unmatched: DataFrame
) -> DataFrame:
    """Return each search with its phone's row counts in both tables and a ``status`` (``refused`` if empty)."""
    with_counts = _with_result_counts(
        searches.select("search_id", "phone"), "phone", matched, unmatched, usable_phone
    )
    status = status_from_counts(F.col("matched_rows"), F.col("unmatched_rows"))
    return with_counts.withColumn(
        "status", F.when(is_filled("phone"), status).otherwise("refused")
    )


def status_by_number(
    searches: DataFrame, matched: DataFrame, unmatched: DataFrame
) -> DataFrame:
    """Return each search with row counts in both tables, joined on the normalized national ``number``."""
    normalized_searches = searches.select(
        "search_id", national_number("phone").alias("number")
    )
    return _with_result_counts(
        normalized_searches, "number", matched, unmatched, national_number
    )


def status_at_search_time(
    searches: DataFrame, records: DataFrame, policy: RetryPolicy = DEFAULT_RETRY_POLICY
) -> DataFrame:
    """Count the phone's ``waiting``, ``matched`` and ``expired`` records as of each search.

    ``records`` must contain all stored records, with their phone. Each record emits two events: it starts waiting
    at publish time, and transitions to matched or expired at the end of the window in which it is resolved.
    """
    matched_flag = F.col("matched").cast("int")
    start_event = {"at": F.col("publish_ts"), "waiting": 1, "matched": 0, "expired": 0}
    end_event = {
        "at": policy.end_of("settled"),
        "waiting": -1,
        "matched": matched_flag,
        "expired": 1 - matched_flag,
    }
    searched_records = materialize(
        look_up(records, _searched_phones(searches), ["phone"], "left_semi"),
        "looked-for",
    )
    events = fates(records, policy, of=searched_records).select(
        "phone", explode_rows(start_event, end_event)
    )
    probes = searches.select("search_id", "phone", F.col("searched_ts").alias("at"))
    state_cols = ("waiting", "matched", "expired")
    return cumulative_sums_as_of(probes, events, ["phone"], state_cols).select(
        "search_id", *state_cols
    )
