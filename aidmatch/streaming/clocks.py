"""Watermark clocks that close windows for jobs with table-backed state. Clock state is stored in the batch's notes."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from time import monotonic

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aidmatch.functions.clock import SECONDS_PER_MINUTE, period_index
from aidmatch.operators.frames import union_by_name
from aidmatch.operators.skew import find_hot_keys_from_counts, look_up
from aidmatch.schemas import SIDES
from aidmatch.sources.versions import VersionStore
from aidmatch.streaming.runtime import HEARTBEAT, StreamSettings, send_heartbeat
from aidmatch.streaming.sinks import MicroBatch

_MIN_TIME_SENTINEL = -(2**62)
# About six months of one-minute windows, or a few tens of megabytes per executor.
_MOST_BROADCAST_WINDOWS = 250_000

# Returns whether a side's topic contains a message published after the given epoch second.
BacklogCheck = Callable[[str, int], bool]
# The values of a clock's ``readings`` aggregates for one batch, keyed by alias.
LatestEventTimes = Mapping[str, int | None]


def first_open(batch: MicroBatch) -> int:
    """Return the index of the first window not closed by an earlier batch."""
    return batch.before.get("first_open", _MIN_TIME_SENTINEL)


def _max_publish_second(kind: str) -> Column:
    return F.max(F.when(F.col("type") == kind, F.unix_seconds("publish_ts"))).alias(
        kind
    )


@dataclass(frozen=True)
class SlowerTopicClock:
    """Closes a window once both topics pass its end by the allowed lateness, or a heartbeat marks it complete.

    A topic with a backlog holds back the watermark until it catches up. An idle topic holds it back by at most
    ``settings.idle_seconds``. ``holds_later`` distinguishes the two cases; if it is not set, a topic is
    considered idle when the batch contains none of its messages.
    """

    settings: StreamSettings
    window_seconds: int = SECONDS_PER_MINUTE
    holds_later: BacklogCheck | None = None

    def mark_late(
        self, batch: MicroBatch, rows: DataFrame
    ) -> tuple[DataFrame, dict[str, DataFrame]]:
        """Return the batch's ``rows`` (in any partitioning) with a ``too_late`` flag, and no tables to write."""
        return (
            rows.withColumn(
                "too_late",
                period_index("publish_ts", self.window_seconds) < first_open(batch),
            ),
            {},
        )

    def readings(self) -> list[Column]:
        """Return aggregate expressions for the latest publish time of each message type in a batch."""
        return [_max_publish_second(kind) for kind in (*SIDES, HEARTBEAT)]

    def advance(self, batch: MicroBatch, batch_times: LatestEventTimes) -> int:
        """Advance the watermark using the batch's ``readings`` and return the first open window."""
        latest = dict.fromkeys(batch_times, _MIN_TIME_SENTINEL) | batch.before.get(
            "latest", {}
        )
        latest |= {
            kind: max(second, latest[kind])
            for kind, second in batch_times.items()
            if second is not None
        }
        slower, faster = sorted(SIDES, key=latest.get)
        slower_time = latest[slower]
        idle_seconds = self.settings.idle_seconds

        def get_first_open_at(epoch_second: int) -> int:
            watermark = max(
                epoch_second - self.settings.lateness_seconds, latest[HEARTBEAT]
            )
            return max(
                first_open(batch),
                (
                    watermark // self.window_seconds
                    if watermark > _MIN_TIME_SENTINEL
                    else _MIN_TIME_SENTINEL
                ),
            )

        open_window = get_first_open_at(slower_time)
        # The backlog check may scan the whole topic, so run it only when the result could close a window.
        if (
            idle_seconds is not None
            and (window_if_idle := get_first_open_at(latest[faster] - idle_seconds))
            > open_window
        ):
            has_backlog = (
                self.holds_later(slower, slower_time)
                if self.holds_later
                else batch_times[slower] is not None
            )
            open_window = open_window if has_backlog else window_if_idle
        batch.notes.update(latest=latest, first_open=open_window)
        return open_window


def closing_times(windows_df: DataFrame, closings: DataFrame) -> DataFrame:
    """Add ``closed_ts`` to distinct ``window`` indexes. Each ``closings`` row closes its window and all earlier ones.

    Both inputs have at most one row per window, so the single-partition sort scales with time span, not data volume.
    """
    current_and_later = Window.orderBy(F.desc("window"))
    timeline_df = union_by_name(windows_df.withColumn("_asked", F.lit(True)), closings)
    return (
        timeline_df.withColumn("closed_ts", F.min("closed_ts").over(current_and_later))
        .filter("_asked")
        .drop("_asked")
    )


def with_closing_time(
    rows: DataFrame, window_counts_df: DataFrame, closings: DataFrame
) -> DataFrame:
    """Join ``closed_ts`` onto ``rows`` by ``window``. ``window_counts_df`` has one ``rows`` count per window.

    The windows are counted explicitly to choose the join strategy. Spark would otherwise estimate their size
    from the input volume and shuffle every row.
    """
    closing_times_df = closing_times(window_counts_df.select("window"), closings)
    if window_counts_df.count() <= _MOST_BROADCAST_WINDOWS:
        return look_up(rows, F.broadcast(closing_times_df), ["window"], hot={})
    return look_up(
        rows,
        closing_times_df,
        ["window"],
        hot=find_hot_keys_from_counts(window_counts_df, ["window"], "rows"),
    )


@dataclass(frozen=True)
class ArrivalClock:
    """Closes a window when either topic first delivers a message published past its end by the allowed lateness.

    A record is late if it was received strictly after that. Batches must arrive in ``received_ts`` order, but
    batch boundaries do not affect the result: a window is emitted only once a later delivery confirms that no
    more records share the closing ``received_ts``. Closing times are written to the ``closings`` table.
    """

    settings: StreamSettings
    window_seconds: int = SECONDS_PER_MINUTE

    def _last_closed(self) -> Column:
        return (
            F.floor(
                (F.unix_seconds("publish_ts") - self.settings.lateness_seconds)
                / self.window_seconds
            )
            - 1
        )

    def mark_late(
        self, batch: MicroBatch, rows: DataFrame
    ) -> tuple[DataFrame, dict[str, DataFrame]]:
        """Return the batch's ``rows`` (in any partitioning) with a ``too_late`` flag, and the ``closings`` to write."""
        window_index = period_index("publish_ts", self.window_seconds)
        by_window = batch.rows.groupBy(
            window_index.alias("window"), self._last_closed().alias("closes")
        )
        stats_df = batch.keep(
            by_window.agg(
                F.min("received_ts").alias("closed_ts"), F.count("*").alias("rows")
            ),
            "times",
        )
        closes_open_window = F.isnotnull("closed_ts") & (
            F.col("closes") >= first_open(batch)
        )
        all_closings = closings = stats_df.filter(closes_open_window).select(
            F.col("closes").alias("window"), "closed_ts"
        )
        if pending_closing := batch.before.get("closing"):
            pending_cols = F.lit(pending_closing["window"]), F.timestamp_micros(
                F.lit(pending_closing["by"])
            )
            all_closings = closings.union(
                rows.sparkSession.range(1, numPartitions=1).select(*pending_cols)
            )
        window_counts_df = stats_df.groupBy("window").agg(F.sum("rows").alias("rows"))
        joined_df = with_closing_time(
            rows.withColumn("window", window_index), window_counts_df, all_closings
        )
        is_late = (F.col("window") < first_open(batch)) | (
            F.col("received_ts") > F.col("closed_ts")
        )
        return joined_df.select(*batch.rows.columns, is_late.alias("too_late")), {
            "closings": closings
        }

    def readings(self) -> list[Column]:
        """Return aggregate expressions for a batch's latest heartbeat, latest arrival and last closed window."""
        return [
            _max_publish_second(HEARTBEAT),
            F.max(F.unix_micros("received_ts")).alias("newest"),
            F.max(F.when(F.col("type") != HEARTBEAT, self._last_closed())).alias(
                "furthest"
            ),
        ]

    def advance(
        self, batch: MicroBatch, batch_times: LatestEventTimes, closings: DataFrame
    ) -> int:
        """Advance the watermark using the batch's ``readings`` and ``closings``. Return the first non-final window."""
        pending_closing = batch.before.get("closing")
        open_window = first_open(batch)
        heartbeat = batch_times[HEARTBEAT]
        max_received = batch_times["newest"]
        last_closed = batch_times["furthest"]
        if max_received is not None:
            finalized_df = closings.filter(F.unix_micros("closed_ts") < max_received)
            last_final = finalized_df.agg(
                F.coalesce(F.max("window"), F.lit(_MIN_TIME_SENTINEL - 1))
            ).first()[0]
            if pending_closing:
                last_final = (
                    max(last_final, pending_closing["window"])
                    if pending_closing["by"] < max_received
                    else last_final
                )
                last_closed = max(last_closed, pending_closing["window"])
                max_received = max(max_received, pending_closing["by"])
            pending_closing = {"window": last_closed, "by": max_received}
            open_window = max(open_window, last_final + 1)
        if heartbeat is not None:
            open_window = max(open_window, heartbeat // self.window_seconds)
        batch.notes.update(closing=pending_closing, first_open=open_window)
        return open_window


Clock = SlowerTopicClock | ArrivalClock


def keep_time(
    spark: SparkSession,
    query: StreamingQuery,
    settings: StreamSettings,
    longest_wait: int,
) -> None:
    """Await termination of a ``SlowerTopicClock`` query, advancing its watermark while both topics are idle.

    Idle topics trigger no batches, so heartbeats are sent instead, each adding the elapsed time to the latest
    publish time. They stop once the watermark is ``longest_wait`` seconds past it and nothing remains open.
    """
    store = VersionStore(spark, settings.batches)
    idle_seconds = settings.idle_seconds
    max_publish_time = _MIN_TIME_SENTINEL
    observed_at = monotonic()
    try:
        while not query.awaitTermination(idle_seconds or SECONDS_PER_MINUTE):
            status, version = query.status, store.latest()
            if (
                idle_seconds is None
                or status["isDataAvailable"]
                or not (latest := version and version.notes.get("latest"))
            ):
                continue
            if (publish_time := max(latest[side] for side in SIDES)) > max_publish_time:
                max_publish_time, observed_at = publish_time, monotonic()
            elif (
                max_publish_time > _MIN_TIME_SENTINEL
                and latest[HEARTBEAT] < max_publish_time + longest_wait
            ):
                watermark = (
                    max_publish_time
                    + monotonic()
                    - observed_at
                    - idle_seconds
                    - settings.lateness_seconds
                )
                send_heartbeat(
                    spark, settings, datetime.fromtimestamp(max(watermark, 0), UTC)
                )
    finally:
        query.stop()
