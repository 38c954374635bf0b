"""Data quality rules for the two result tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidmatch.functions.text import is_filled
from aidmatch.operators.frames import all_of, union_by_name, sum_if
from aidmatch.operators.matching import DEFAULT_RETRY_POLICY, RetryPolicy
from aidmatch.reports.alerts import LATITUDE, LONGITUDE
from aidmatch.schemas import MATCH_KEY, SIDES


def rows_per_city(matched: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Count rows per city in both result tables, to reconcile a run against its expected output."""
    combined = union_by_name(
        matched.select("city", F.lit(True).alias("paired")),
        unmatched.select("city", F.lit(False).alias("paired")),
    )
    return combined.groupBy("city").agg(
        F.count_if("paired").alias("matched_rows"),
        F.count_if(~F.col("paired")).alias("unmatched_rows"),
    )


def _any_empty(*columns: str) -> Column:
    return ~all_of(map(is_filled, columns))


def _count_rule_failures(
    table_name: str, df: DataFrame, table_rules: Mapping[str, Column]
) -> DataFrame:
    """Count failures for all rules in one scan. Identical rows are grouped first, which also counts duplicates."""
    rules = {
        "empty_key": _any_empty(*MATCH_KEY),
        "half_located": F.isnull(LATITUDE) != F.isnull(LONGITUDE),
        "near_origin": all_of(
            F.col(axis).between(-0.1, 0.1) for axis in (LATITUDE, LONGITUDE)
        ),
        **table_rules,
    }
    failure_counts = {
        rule: sum_if(condition, "count") for rule, condition in rules.items()
    } | {"repeated_row": F.sum(F.col("count") - 1)}
    aggregates = {"total_rows": F.sum("count"), **failure_counts}
    return (
        df.groupBy(df.columns)
        .count()
        .agg(
            *(
                F.coalesce(expr, F.lit(0)).alias(name)
                for name, expr in aggregates.items()
            )
        )
        .unpivot("total_rows", list(failure_counts), "rule", "failing_rows")
        .select(
            F.lit(table_name).alias("table_name"), "rule", "total_rows", "failing_rows"
        )
    )


def check_results(
    matched: DataFrame, unmatched: DataFrame, policy: RetryPolicy = DEFAULT_RETRY_POLICY
) -> DataFrame:
    """Count failing rows per table and rule. A row may fail more than one rule."""
    matched_rules = {
        "no_phone": _any_empty("affected_phone", "volunteer_phone"),
        "no_name": _any_empty("affected_name", "volunteer_name"),
        "self_pair": is_filled("affected_phone")
        & (F.col("affected_phone") == F.col("volunteer_phone")),
    }
    unmatched_rules = {
        "no_phone": _any_empty("phone"),
        "bad_type": F.isnull("type") | ~F.col("type").isin(*SIDES),
        "not_exhausted": F.isnull("processed")
        | (F.col("processed") < policy.max_attempts),
    }
    return union_by_name(
        _count_rule_failures("matched", matched, matched_rules),
        _count_rule_failures("unmatched", unmatched, unmatched_rules),
    )
