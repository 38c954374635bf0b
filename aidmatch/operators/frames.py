"""DataFrame utilities shared by the operators."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache, reduce, wraps
from operator import and_, or_

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def built_once(build: Callable) -> Callable:
    """Memoize an expression builder per active SparkContext.

    A large expression takes hundreds of calls into the JVM, which every micro-batch would otherwise repeat.
    """
    cached_build = cache(lambda _context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def sum_if(condition: Column, amount: Column | str) -> Column:
    """Sum ``amount`` over the rows of a group that satisfy ``condition``, returning 0 if none do."""
    return F.sum(
        F.when(
            condition, F.col(amount) if isinstance(amount, str) else amount
        ).otherwise(0)
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_rows(*rows: Mapping[str, Column | int]) -> Column:
    """Return a generator expression that expands each input row into ``rows``, which must have the same columns."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    )
    return F.inline(F.array(*structs))


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row.

    After a plain ``withColumn``, Catalyst inlines the expression into every downstream filter that references
    the column. A generator expression prevents this.
    """
    return df.select("*", explode_rows(columns))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared columns ``keys`` using null-safe equality.

    Adaptive query execution splits a skewed key across tasks only if both sides come directly from a shuffle,
    which is not the case for a side just grouped by the same keys. A null-safe comparison partitions on
    derived expressions, so each side gets its own shuffle and skew join optimization applies. No join hint
    is set: Spark broadcasts a side only when its size is under the session's threshold.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def hint_sort_merge(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which can spill to disk, for joins where both sides grow with data volume.

    Spark estimates a side's size from its compressed files and ignores the rows that ``explode`` adds.
    """
    return df.hint("merge")


def null_safe_merge_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Apply ``null_safe_join`` with a sort-merge hint, for two large inputs."""
    return null_safe_join(left, hint_sort_merge(right), keys, how)
