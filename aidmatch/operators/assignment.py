"""FIFO assignment with at most one offer per request and one request per offer.

Queue processing is inherently sequential, so three optimizations keep it from becoming one long task:

- Records whose wait never overlaps with the other side's are filtered out in the JVM. The rest are sorted
  within each second, and their positions are offset by the cumulative count of the preceding seconds.
- Consecutive records in a queue with the same arrival and deadline form a *run*. Matching operates on run
  lengths, and only the resulting *spans* of positions are joined back to the records.
- A key with very many runs is split into time *segments* (the ``stretch`` column), processed in parallel. A
  segment is recomputed only if the queue carried over from the previous one changes. After n iterations the
  first n segments are final; in practice the initial state soon stops mattering and a few iterations suffice.
"""

import sys
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidmatch.operators.frames import (
    null_safe_merge_join,
    null_safe_join,
    union_by_name,
)
from aidmatch.operators.matching import (
    DEFAULT_RETRY_POLICY,
    RetryPolicy,
    with_wait_windows,
)
from aidmatch.operators.messages import is_offer, is_request
from aidmatch.schemas import MATCH_KEY, OFFER, REQUEST
from aidmatch.sources.scratch import materialize

# Pickle this module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RUNS_PER_SEGMENT = 1_000_000
_MAX_SPAN_PAIRS = 10_000
_ROWS_PER_BATCH = 10_000
_SEGMENT_KEY = (*MATCH_KEY, "stretch")
_PER_SECOND_KEY = ("_second", "arrival", "type", *MATCH_KEY)


class QueueRun(NamedTuple):
    """``size`` consecutive queued records, starting at position ``place`` in their arrival window."""

    type: str
    arrival: int
    place: int
    size: int
    deadline: int


class MatchSpan(NamedTuple):
    """``pairs`` consecutive requests assigned one-to-one to consecutive offers in ``window``."""

    window: int
    request_arrival: int
    request_place: int
    offer_arrival: int
    offer_place: int
    pairs: int


# Output schema of a processed segment. Each row populates either the run fields or the span fields.
_ASSIGNMENT_FIELDS = {
    **dict.fromkeys(MATCH_KEY, str),
    "stretch": int,
    **QueueRun.__annotations__,
    **MatchSpan.__annotations__,
}


def _match_runs(runs: Iterable[QueueRun]) -> Iterator[MatchSpan | QueueRun]:
    """Match one segment's runs, given in queue order. Yield the matched spans, then the runs still waiting."""
    queues = {REQUEST: deque(), OFFER: deque()}

    def evict_expired_and_check_queues(window: int) -> bool:
        for queue in queues.values():
            while queue and queue[0].deadline < window:
                queue.popleft()
        return all(queues.values())

    for window, arrivals in groupby(runs, lambda run: run.arrival):
        for run in arrivals:
            queues[run.type].append(run)
        while evict_expired_and_check_queues(window):
            request = queues[REQUEST].popleft()
            offer = queues[OFFER].popleft()
            num_pairs = min(request.size, offer.size, _MAX_SPAN_PAIRS)
            yield MatchSpan(
                window,
                request.arrival,
                request.place,
                offer.arrival,
                offer.place,
                num_pairs,
            )
            for run in (request, offer):
                if run.size > num_pairs:
                    queues[run.type].appendleft(
                        run._replace(
                            place=run.place + num_pairs, size=run.size - num_pairs
                        )
                    )
    yield from (
        run for queue in queues.values() for run in queue if run.deadline > window
    )


def _match_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream sorted runs through ``_match_runs`` one segment at a time. Each output row holds a run or a span."""
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True)
    )
    null_run = (None,) * len(QueueRun._fields)
    null_span = (None,) * len(MatchSpan._fields)
    key_length = len(_SEGMENT_KEY)
    output_rows = (
        (
            (*segment_key, *null_run, *item)
            if isinstance(item, MatchSpan)
            else (*segment_key, *item, *null_span)
        )
        for segment_key, segment_rows in groupby(rows, itemgetter(slice(key_length)))
        for item in _match_runs(QueueRun(*row[key_length:]) for row in segment_rows)
    )
    schema = pa.schema(
        {
            name: pa.string() if dtype is str else pa.int64()
            for name, dtype in _ASSIGNMENT_FIELDS.items()
        }
    )
    for chunk in batched(output_rows, _ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk, strict=True)), schema=schema)


def _compute_assignments(runs: DataFrame) -> DataFrame:
    schema = ", ".join(
        f"{name} {'STRING' if dtype is str else 'BIGINT'}"
        for name, dtype in _ASSIGNMENT_FIELDS.items()
    )
    sorted_runs = (
        runs.select(*_SEGMENT_KEY, *QueueRun._fields)
        .repartition(*_SEGMENT_KEY)
        .sortWithinPartitions(*_SEGMENT_KEY, "arrival", "place")
    )
    return sorted_runs.mapInArrow(_match_partition, schema)


def _find_matchable_seconds(records: DataFrame) -> DataFrame:
    """Return the seconds, per key and side, whose records may match, with their queue offset as ``_ahead``."""
    key_window = Window.partitionBy(*MATCH_KEY)

    def overlaps_with(is_other_side: Column) -> Column:
        latest_deadline = F.max(F.when(is_other_side, F.col("deadline"))).over(
            key_window.orderBy("arrival")
        )
        next_arrival = F.min(F.when(is_other_side, F.col("arrival"))).over(
            key_window.orderBy(F.desc("arrival"))
        )
        return (latest_deadline >= F.col("arrival")) | (
            next_arrival <= F.col("deadline")
        )

    offset_window = Window.partitionBy(*MATCH_KEY, "arrival", "type").orderBy("_second")
    return (
        records.groupBy(*_PER_SECOND_KEY)
        .agg(F.count("*").alias("records"), F.max("deadline").alias("deadline"))
        .withColumn(
            "contested",
            F.when(is_request(), overlaps_with(is_offer())).otherwise(
                overlaps_with(is_request())
            ),
        )
        .filter("contested")
        .select(
            *_PER_SECOND_KEY,
            (F.sum("records").over(offset_window) - F.col("records")).alias("_ahead"),
        )
    )


def _with_queue_positions(records: DataFrame) -> DataFrame:
    """Return matchable records with their position per side and arrival window (``place``) and run start (``run``)."""
    records = records.withColumn("_second", F.unix_seconds("publish_ts"))
    queue_window = Window.partitionBy(*_PER_SECOND_KEY).orderBy(
        "publish_ts", "message_id"
    )
    is_run_start = ~F.col("deadline").eqNullSafe(F.lag("deadline").over(queue_window))
    return (
        null_safe_merge_join(records, _find_matchable_seconds(records), _PER_SECOND_KEY)
        .withColumns(
            {
                "place": F.col("_ahead") + F.row_number().over(queue_window),
                "_starts": is_run_start,
            }
        )
        .withColumn(
            "run", F.max(F.when(F.col("_starts"), F.col("place"))).over(queue_window)
        )
        .select("type", "message_id", *MATCH_KEY, "arrival", "deadline", "place", "run")
    )


def _build_runs(queued: DataFrame, runs_per_segment: int) -> DataFrame:
    """Aggregate records into runs and assign each to a segment (``stretch``), numbered from 1 per key."""
    runs = queued.groupBy(
        *MATCH_KEY, "type", "arrival", F.col("run").alias("place"), "deadline"
    ).agg(F.count("*").alias("size"))
    key_window = Window.partitionBy(*MATCH_KEY)
    preceding_runs = F.sum("count").over(key_window.orderBy("arrival")) - F.col("count")
    segments = (
        queued.filter(F.col("place") == F.col("run"))
        .groupBy(*MATCH_KEY, "arrival")
        .count()
        .withColumn("_cut", F.floor(preceding_runs / runs_per_segment))
        .withColumn(
            "stretch", F.dense_rank().over(key_window.orderBy("_cut")).cast("long")
        )
        .select(*MATCH_KEY, "arrival", "stretch")
    )
    return null_safe_merge_join(runs, segments, ["arrival", *MATCH_KEY])


def _spans(runs: DataFrame) -> DataFrame:
    """Return the matched spans, recomputing segments until the queues carried over between them converge."""
    later_segments = runs.filter(F.col("stretch") > 1).select(*_SEGMENT_KEY).distinct()
    if later_segments.isEmpty():
        return _compute_assignments(runs).filter(F.isnotnull("pairs"))

    def get_carryover(results: DataFrame) -> DataFrame:
        pending = results.filter(F.isnull("pairs")).withColumn(
            "stretch", F.col("stretch") + 1
        )
        return null_safe_join(
            pending, later_segments, _SEGMENT_KEY, "left_semi"
        ).select(*_SEGMENT_KEY, *QueueRun._fields)

    results = materialize(_compute_assignments(runs), "served")
    changes = get_carryover(results)
    while not (
        stale := materialize(changes.select(*_SEGMENT_KEY).distinct(), "stale")
    ).isEmpty():
        carryover = get_carryover(results)
        recomputed = _compute_assignments(
            null_safe_join(
                union_by_name(runs, carryover), stale, _SEGMENT_KEY, "left_semi"
            )
        )
        results = materialize(
            union_by_name(
                null_safe_join(results, stale, _SEGMENT_KEY, "left_anti"), recomputed
            ),
            "served",
        )
        # A run in the symmetric difference of the old and new carryover makes the receiving segment stale.
        changes = (
            union_by_name(carryover, get_carryover(results))
            .groupBy(*carryover.columns)
            .count()
            .filter("count = 1")
        )
    return results.filter(F.isnotnull("pairs"))


def assign(
    records: DataFrame,
    policy: RetryPolicy = DEFAULT_RETRY_POLICY,
    runs_per_segment: int = RUNS_PER_SEGMENT,
) -> DataFrame:
    """Return one row per assignment, with both message ids, the ``window_start`` and the match key.

    In every window the waiting requests and offers of a key are each ordered by ``publish_ts``, then
    ``message_id``, and are paired in FIFO order until one side is exhausted. The rest stay queued.
    """
    queued = materialize(
        _with_queue_positions(with_wait_windows(records, policy)), "queues"
    )
    spans = _spans(materialize(_build_runs(queued, runs_per_segment), "runs")).select(
        *MATCH_KEY, *MatchSpan._fields
    )
    pairs = spans.withColumn(
        "_offset", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pairs") - 1))
    )
    for side, role in ((REQUEST, "request"), (OFFER, "offer")):
        id_lookup = queued.filter(F.col("type") == side).select(
            *MATCH_KEY,
            "arrival",
            "place",
            F.col("message_id").alias(f"{role}_message_id"),
        )
        keyed_pairs = pairs.withColumns(
            {
                "arrival": F.col(f"{role}_arrival"),
                "place": F.col(f"{role}_place") + F.col("_offset"),
            }
        )
        pairs = null_safe_merge_join(
            keyed_pairs, id_lookup, ["arrival", "place", *MATCH_KEY]
        )
    return pairs.select(
        "request_message_id",
        "offer_message_id",
        policy.start_of("window").alias("window_start"),
        *MATCH_KEY,
    )
