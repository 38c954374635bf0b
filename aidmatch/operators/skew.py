"""Lookup joins for skewed tables, where a few keys (such as help desks or duplicates) hold a large share of rows.

Adaptive query execution splits a hot key only if it is enabled and detects the skew, which it may miss with
thousands of shuffle partitions. These joins detect the hot keys themselves and salt only those.

A key is hot if it would fill more than half an average partition, so there are fewer than 2 * partitions of them.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidmatch.operators.frames import null_safe_join

# Maps a salt count to the hashes of the keys that use that many salts.
HotKeys = Mapping[int, Sequence[int]]

# Size bounds for Spark's frequent-items sketch: its default and its maximum.
_FEWEST_COUNTERS = 10_000
_MOST_COUNTERS = 1_000_000


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})"


def _split(
    counts: Iterable[tuple[int, int]], total_rows: int, num_partitions: int
) -> HotKeys:
    """Assign each hot key a power-of-two salt count, targeting at most a quarter of a partition per salt."""
    hot = defaultdict(list)
    for key_hash, count in counts:
        if count > 1 and 2 * count * num_partitions > total_rows:
            hot[
                min(
                    num_partitions,
                    1 << (4 * count * num_partitions // total_rows).bit_length(),
                )
            ].append(key_hash)
    return hot


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the hot keys in ``rows`` using a frequent-items sketch over only the key columns."""
    num_partitions = get_shuffle_partitions(rows)
    num_counters = min(max(16 * num_partitions, _FEWEST_COUNTERS), _MOST_COUNTERS)
    sketch = F.expr(
        f"approx_top_k({_key_hash_sql(keys)}, {min(2 * num_partitions, num_counters)}, {num_counters})"
    )
    return _split(*rows.agg(sketch, F.count("*")).first(), num_partitions)


def find_hot_keys_from_counts(
    key_counts: DataFrame, keys: Sequence[str], count: str
) -> HotKeys:
    """Find the hot keys from precomputed ``key_counts`` (one row per key) without rescanning the source rows."""
    num_partitions = get_shuffle_partitions(key_counts)
    sizes = key_counts.select(F.expr(_key_hash_sql(keys)).alias("hashed"), count)
    grand_total = sizes.agg(F.lit(None).cast("long"), F.sum(count))
    counts_by_hash = dict(
        sizes.orderBy(F.desc(count))
        .limit(2 * num_partitions)
        .union(grand_total)
        .collect()
    )
    total_rows = counts_by_hash.pop(None)
    return _split(counts_by_hash.items(), total_rows, num_partitions)


def look_up(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run a salted ``null_safe_join`` against a lookup ``table`` with one row per key and matching key types.

    Hot keys are detected from ``rows`` unless ``hot`` is given, which is preferable if ``rows`` is expensive to
    compute. Their rows are salted by partition ID and their lookup row is replicated for each salt. This
    distributes even exact duplicates and, unlike a random salt, is deterministic across task retries.
    """
    hot = find_hot_keys(rows, keys) if hot is None else hot
    if not hot:
        return null_safe_join(rows, table, keys, how)
    cases = (
        f"WHEN {_key_hash_sql(keys)} IN ({', '.join(map(str, hashes))}) THEN {salts}"
        for salts, hashes in hot.items()
    )
    num_salts = F.expr(f"CASE {' '.join(cases)} ELSE 1 END")
    salted = rows.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return null_safe_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")
