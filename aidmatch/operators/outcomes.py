"""Build the matcher's outputs from settled records: pairs, expired records and retries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidmatch import schemas
from aidmatch.operators.frames import union_by_name, with_columns_evaluated_once
from aidmatch.operators.matching import DEFAULT_RETRY_POLICY, RetryPolicy
from aidmatch.operators.messages import (
    COORDINATE_FIELDS,
    encode_without_counter,
    has_complete_key,
    is_offer,
    is_request,
    incremented_counter,
    append_counter_and_type,
)
from aidmatch.operators.skew import get_shuffle_partitions
from aidmatch.schemas import MATCH_KEY

TILE_SIZE = 512
# Maximum tiles per side, already more than any cluster has tasks for. Larger groups get larger tiles instead.
_MAX_TILES = 16_384
_WINDOWS_PER_ARRAY = 1024


def tiles(
    settled: DataFrame,
    of_request: Sequence[Column | str],
    of_offer: Sequence[Column | str],
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Group matched records into tiles: ``settled``, the key, and arrays of ``requests`` and ``offers`` to pair.

    Every request in a group is paired with every offer, so m requests and n offers produce m * n pairs.
    Each group is split into tiles of about ``tile_side`` records per side. The partition count is explicit
    because adaptive query execution sizes tasks by their input and would coalesce the small tiles again.

    Tiles are assigned by row position in ``settled``, which distributes even exact duplicates. Pass a
    materialized table so that a retried task sees the same positions.
    """

    def num_tiles(size_col: str) -> Column:
        return F.least(
            F.ceil(F.greatest(size_col, F.lit(1)) / tile_side), F.lit(_MAX_TILES)
        )

    def explode_tile_indices(is_side: Column, size_col: str) -> Column:
        assigned = F.array(F.pmod("_lot", num_tiles(size_col)))
        all_tiles = F.sequence(F.lit(0).cast("long"), num_tiles(size_col) - 1)
        return F.explode(F.when(is_side, assigned).otherwise(all_tiles))

    tile_keys = ("settled", "_row", "_column", *MATCH_KEY)
    request = F.when(is_request(), F.struct(*of_request))
    offer = F.when(is_offer(), F.struct(*of_offer))
    return (
        settled.filter("matched")
        .withColumn("_lot", F.xxhash64(F.monotonically_increasing_id()))
        .withColumn("_row", explode_tile_indices(is_request(), "requests"))
        .withColumn("_column", explode_tile_indices(is_offer(), "offers"))
        .select(*tile_keys, request.alias("request"), offer.alias("offer"))
        .repartition(get_shuffle_partitions(settled), *tile_keys)
        .groupBy(*tile_keys)
        .agg(
            F.collect_list("request").alias("requests"),
            F.collect_list("offer").alias("offers"),
        )
        .drop("_row", "_column")
    )


def explode_pairs(tiled: DataFrame) -> DataFrame:
    """Explode tiles into one row per request-offer pair, with ``settled``, the key and each side's columns."""
    by_request = tiled.select("settled", *MATCH_KEY, "offers", F.inline("requests"))
    return by_request.select("*", F.inline("offers")).drop("offers")


def build_pairs(
    settled: DataFrame,
    of_request: Sequence[Column | str],
    of_offer: Sequence[Column | str],
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return one row per matched request-offer pair, with the given columns from each side."""
    return explode_pairs(tiles(settled, of_request, of_offer, tile_side))


def _message_id_columns() -> tuple[list[Column], list[Column]]:
    return [F.col("message_id").alias("request_message_id")], [
        F.col("message_id").alias("offer_message_id")
    ]


def build_matched_tiles(settled: DataFrame, with_ids: bool = False) -> DataFrame:
    """Build ``tiles`` with the matched table's columns. ``with_ids`` adds the message IDs for the outcome log."""
    of_request, of_offer = _message_id_columns() if with_ids else ([], [])
    of_request += [
        F.col(name).alias(f"affected_{name}")
        for name in ("name", "phone", *COORDINATE_FIELDS)
    ]
    of_offer += [F.col(name).alias(f"volunteer_{name}") for name in ("name", "phone")]
    return tiles(settled, of_request, of_offer)


def build_matched_pairs(settled: DataFrame) -> DataFrame:
    """Return the window (``settled``) and the matched table's nine columns for every pair."""
    return explode_pairs(build_matched_tiles(settled)).select(
        "settled", *schemas.MATCHED.names
    )


def matched_rows(settled: DataFrame) -> DataFrame:
    """Return the rows for the matched table."""
    return build_matched_pairs(settled.filter(has_complete_key())).drop("settled")


def null_key_pairs(settled: DataFrame) -> DataFrame:
    """Return pairs with a null key field. They consume their records but are excluded from the matched table."""
    return build_matched_pairs(settled.filter(~has_complete_key())).drop("settled")


def to_unmatched(records: DataFrame) -> DataFrame:
    """Project requests and offers onto the unmatched table's twelve columns."""
    renamed = records.withColumnsRenamed(
        {name: f"affected_{name}" for name in COORDINATE_FIELDS}
    )
    return renamed.select(*schemas.UNMATCHED.names)


def unmatched_rows(
    settled: DataFrame, policy: RetryPolicy = DEFAULT_RETRY_POLICY
) -> DataFrame:
    """Return expired records for the unmatched table, with the counter after their last attempt."""
    counter = F.greatest(incremented_counter(), F.lit(policy.max_attempts))
    return to_unmatched(
        settled.filter(~F.col("matched")).withColumn("processed", counter)
    )


def retries(
    settled: DataFrame,
    policy: RetryPolicy = DEFAULT_RETRY_POLICY,
    since: int | None = None,
    until: int | None = None,
) -> DataFrame:
    """Return one retry message per failed, non-final attempt in the windows ``[since, until)``.

    ``retry_ts`` is the end of the window and ``value`` is the record as JSON, with its counter incremented.
    """
    first_window = F.greatest("arrival", F.lit(since).cast("long"))
    last_window = F.least("settled", F.lit(until).cast("long")) - 1
    chunk_start = F.col("_piece")
    return (
        with_columns_evaluated_once(
            settled.filter(first_window <= last_window),
            _uncounted=encode_without_counter(),
        )
        # Explode long window ranges in chunks to bound the array size.
        .withColumn(
            "_piece",
            F.explode(F.sequence(first_window, last_window, F.lit(_WINDOWS_PER_ARRAY))),
        )
        .withColumn(
            "_failed",
            F.explode(
                F.sequence(
                    chunk_start,
                    F.least(chunk_start + _WINDOWS_PER_ARRAY - 1, last_window),
                )
            ),
        )
        .withColumn(
            "processed", F.col("processed") + (F.col("_failed") - F.col("arrival") + 1)
        )
        .select(
            "type",
            "message_id",
            policy.end_of("_failed").alias("retry_ts"),
            *MATCH_KEY,
            "processed",
            append_counter_and_type(F.col("_uncounted")).alias("value"),
        )
    )


def _to_log_rows(rows: DataFrame, policy: RetryPolicy, outcome: Column) -> DataFrame:
    return rows.select(
        outcome.alias("outcome"),
        policy.start_of("settled").alias("window_start"),
        *MATCH_KEY,
        "request_message_id",
        "offer_message_id",
    )


def unpaired_outcome_log(
    records: DataFrame, policy: RetryPolicy, outcome: Column
) -> DataFrame:
    """Return one log row per unpaired record, in its ``settled`` window."""
    id_cols = {
        "request_message_id": F.when(is_request(), F.col("message_id")),
        "offer_message_id": F.when(is_offer(), F.col("message_id")),
    }
    return _to_log_rows(records.withColumns(id_cols), policy, outcome)


def outcome_log(
    settled: DataFrame,
    policy: RetryPolicy = DEFAULT_RETRY_POLICY,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Return every final outcome (``matched``, ``refused`` or ``expired``) with its message IDs.

    Pass ``pairs``, including their message IDs, if they have already been computed.
    """
    pairs = build_pairs(settled, *_message_id_columns()) if pairs is None else pairs
    return union_by_name(
        _to_log_rows(
            pairs, policy, F.when(has_complete_key(), "matched").otherwise("refused")
        ),
        unpaired_outcome_log(
            settled.filter(~F.col("matched")), policy, F.lit("expired")
        ),
    )


def attempt_log(
    settled: DataFrame, policy: RetryPolicy = DEFAULT_RETRY_POLICY
) -> DataFrame:
    """Return the outcomes of one attempt: ``matched``, ``non_matched_affected`` or ``non_matched_volunteer``."""
    return union_by_name(
        _to_log_rows(
            build_pairs(settled, *_message_id_columns()), policy, F.lit("matched")
        ),
        unpaired_outcome_log(
            settled.filter(~F.col("matched")),
            policy,
            F.concat(F.lit("non_matched_"), "type"),
        ),
    )
