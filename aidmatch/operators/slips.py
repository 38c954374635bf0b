"""Find strings at edit distance 1 without comparing all pairs in a group.

A single edit leaves one half of a string unchanged, so the halves serve as blocking keys. If exactly two
strings share a half, they form a candidate pair. Larger buckets use deletion neighbourhoods, removing each
position in turn: two strings that become equal differ only at that position, and a string that becomes
another is one deletion away from it. Joining on these variants scales with the output size, even for very
large buckets. Halves and variants are shuffled as hashes, and every candidate is verified on the original strings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidmatch.operators.frames import null_safe_merge_join, union_by_name
from aidmatch.operators.skew import look_up
from aidmatch.sources.scratch import materialize

# Deletions are applied within blocks of this length to avoid copying a long string for every position.
_BLOCK_SIZE = 256


def _split_halves(
    df: DataFrame, group_cols: Sequence[str], text_col: str, equal_lengths: bool
) -> DataFrame:
    """Hash each string's prefix and suffix, sized as the halves of the shorter string in a potential pair."""
    half_hashes = []
    for shorter_length in (
        [F.length(text_col)]
        if equal_lengths
        else [F.length(text_col), F.length(text_col) - 1]
    ):
        prefix_length = F.shiftright(shorter_length, 1)
        half_hashes.append(
            F.xxhash64(*group_cols, shorter_length, F.left(text_col, prefix_length))
        )
        half_hashes.append(
            F.xxhash64(
                *group_cols,
                -1 - shorter_length,
                F.right(text_col, shorter_length - prefix_length),
            )
        )
    return df.select("id", F.explode(F.array(*half_hashes)).alias("half"))


def _split_blocks(
    df: DataFrame, group_cols: Sequence[str], text_col: str, width: int
) -> DataFrame:
    """Extract a block of ``width`` every ``_BLOCK_SIZE`` code points, hashing the surrounding text as ``around``."""
    start = F.col("start")
    context_hash = F.xxhash64(
        *group_cols,
        start,
        F.left(text_col, start),
        F.substr(text_col, start + width + 1),
    )
    return df.withColumn(
        "start",
        F.explode(F.sequence(F.lit(0), F.length(text_col) - 1, F.lit(_BLOCK_SIZE))),
    ).select(
        "id",
        context_hash.alias("around"),
        F.substr(text_col, start + 1, F.lit(width)).alias("block"),
    )


def _deletion_hashes(blocks: DataFrame, position_key: Column) -> DataFrame:
    exploded = blocks.withColumn(
        "position", F.explode(F.sequence(F.lit(1), F.length("block")))
    )
    deletion_variant = F.overlay("block", F.lit(""), "position", 1)
    return exploded.select(
        "id", F.xxhash64("around", position_key, deletion_variant).alias("remainder")
    )


def _pairs_by_deletion_hash(
    df: DataFrame, group_cols: Sequence[str], text_col: str, equal_lengths: bool
) -> DataFrame:
    blocks = _split_blocks(df, group_cols, text_col, _BLOCK_SIZE)
    any_position = F.lit(0)
    left = right = _deletion_hashes(blocks, F.col("position"))
    if not equal_lengths:
        left = union_by_name(
            left,
            _deletion_hashes(
                _split_blocks(df, group_cols, text_col, _BLOCK_SIZE + 1), any_position
            ),
        )
        right = union_by_name(
            right,
            blocks.select(
                "id", F.xxhash64("around", any_position, "block").alias("remainder")
            ),
        )
    return (
        null_safe_merge_join(
            left, right.withColumnRenamed("id", "other"), ["remainder"]
        )
        .filter(F.col("id") != F.col("other"))
        .select(
            F.least("id", "other").alias("first_id"),
            F.greatest("id", "other").alias("second_id"),
        )
    )


def find_one_edit_pairs(
    df: DataFrame, group_cols: Sequence[str], text_col: str, equal_lengths: bool = False
) -> DataFrame:
    """Return ``(first_id, second_id, *group_cols)`` for rows in a group whose ``text_col`` differs by one code point.

    ``df`` must be materialized with a unique ``id``, and ``text_col`` must be non-empty and unique within its
    group. Set ``equal_lengths`` if all strings have the same length, to skip checking insertions and deletions.
    """
    halves = _split_halves(df, group_cols, text_col, equal_lengths)
    buckets = halves.groupBy("half").agg(
        F.count("*").alias("texts"),
        F.min("id").alias("first_id"),
        F.max("id").alias("second_id"),
    )
    buckets = materialize(buckets.filter(F.col("texts") > 1), "halves")
    direct_pairs = buckets.filter(F.col("texts") == 2).select("first_id", "second_id")
    large_bucket_ids = look_up(
        halves, buckets.filter(F.col("texts") > 2), ["half"], "left_semi"
    )
    large_bucket_rows = materialize(
        null_safe_merge_join(df, large_bucket_ids, ["id"], "left_semi"), "crowds"
    )
    candidates = union_by_name(
        direct_pairs,
        _pairs_by_deletion_hash(large_bucket_rows, group_cols, text_col, equal_lengths),
    ).distinct()

    def select_side(side: str) -> DataFrame:
        return df.select(
            F.col("id").alias(f"{side}_id"), *group_cols, F.col(text_col).alias(side)
        )

    with_first = null_safe_merge_join(candidates, select_side("first"), ["first_id"])
    with_both = null_safe_merge_join(
        with_first, select_side("second"), ["second_id", *group_cols]
    )
    return with_both.filter(F.levenshtein("first", "second", 1) == 1).select(
        "first_id", "second_id", *group_cols
    )
