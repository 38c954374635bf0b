"""A Bloom filter stored as a table, so it can be built and probed in parallel at any size.

All bits of a value fall in one 64-bit word (a blocked Bloom filter), so building is a ``bit_or`` per word and
probing is one equi-join. Each row holds a ``word`` index, its ``bits``, and the filter's total number of ``words``.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidmatch.operators.frames import null_safe_join

# Four values per word and six bits per value give a false positive rate of about 0.4%.
_VALUES_PER_WORD = 4
_BITS_PER_VALUE = 6


def _word_index(column: str, num_words: int) -> Column:
    return F.pmod(F.xxhash64(column), num_words)


def _bit_mask(column: str) -> Column:
    # Each bit position comes from the next six bits of a second hash.
    second_hash = f"xxhash64(`{column}`, 1)"
    return F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({second_hash}, {6 * n}) & 63))"
            for n in range(_BITS_PER_VALUE)
        )
    )


def build_bloom_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter of the non-null values in ``column``, sized by their approximate distinct count."""
    df = df.select(column).dropna()
    distinct_count = df.agg(F.approx_count_distinct(column, 0.05)).first()[0]
    num_words = max(1, math.ceil(distinct_count / _VALUES_PER_WORD))
    bloom_filter = df.groupBy(_word_index(column, num_words).alias("word")).agg(
        F.bit_or(_bit_mask(column)).alias("bits")
    )
    return bloom_filter.withColumn("words", F.lit(num_words).cast("long"))


def with_membership_flag(
    df: DataFrame, column: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add a flag that is true for every value in the Bloom filter, with occasional false positives."""
    size_row = bloom_filter.select("words").first()
    joined = null_safe_join(
        df.withColumn("word", _word_index(column, size_row[0] if size_row else 1)),
        bloom_filter,
        ["word"],
        "left",
    )
    might_contain = (
        F.col("bits").bitwiseAND(_bit_mask(column)).eqNullSafe(_bit_mask(column))
    )
    return joined.select(*df.columns, might_contain.alias(output_col))
