"""Shared settings, event-time handling and query startup for streaming jobs.

Event time is ``publish_ts``. A job's clock follows the slower of its topics, minus the allowed lateness.
Every job also consumes *heartbeats*: each guarantees that all messages published before its timestamp have
been delivered.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from aidmatch.functions.clock import SECONDS_PER_DAY, MICROS_PER_SECOND
from aidmatch.operators.frames import union_by_name
from aidmatch.schemas import ENVELOPE
from aidmatch.sources.files import HadoopFileSystem
from aidmatch.sources.tables import stream_table
from aidmatch.sources.topics import require_settings

HEARTBEAT = "heartbeat"
_EPOCH = date(1970, 1, 1)
END_OF_TIME = datetime(9999, 6, 1, tzinfo=UTC)
# An allowed lateness so large that only a heartbeat can close a window. Use for input not ordered by event time.
HOLD_OPEN_SECONDS = (date.max - date.min).days * SECONDS_PER_DAY + SECONDS_PER_DAY

# Defaults unless set on the Spark session: store state in RocksDB and merge session windows before the shuffle.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_query_start_lock = Lock()


@dataclass(frozen=True)
class StreamSettings:
    """Configuration for a streaming job.

    ``checkpoint`` is a job-specific directory on shared storage; restarting with it resumes the job.
    ``lateness_seconds`` is how long a window stays open after its end. With ``trigger_seconds`` the job
    runs until it is stopped; otherwise it processes the available data and terminates.
    ``earliest_day`` is the initial watermark. Only a backfill of arbitrary dates needs an earlier one.
    ``idle_seconds`` is how long an idle topic may block the matcher or the minute report; None means no timeout.
    """

    checkpoint: str
    lateness_seconds: int = 0
    trigger_seconds: int | None = None
    earliest_day: date = _EPOCH
    idle_seconds: int | None = 60

    def __post_init__(self):
        require_settings(checkpoint=self.checkpoint)
        if min(self.lateness_seconds, self.idle_seconds or 0) < 0:
            raise ValueError("lateness_seconds and idle_seconds must not be negative")

    @property
    def heartbeats(self) -> str:
        return f"{self.checkpoint}/heartbeats"

    @property
    def batches(self) -> str:
        return f"{self.checkpoint}/batches"

    def part(self, name: str) -> "StreamSettings":
        """Return settings for another query of the same job, with its own checkpoint subdirectory."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


def send_heartbeat(
    spark: SparkSession, settings: StreamSettings, timestamp: datetime
) -> None:
    """Write a heartbeat so the job can close all windows ending at or before ``timestamp``. The job need not be running."""
    spark.range(1, numPartitions=1).select(
        F.lit(timestamp).alias("publish_ts")
    ).write.mode("append").parquet(settings.heartbeats)


def heartbeats(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    """Read a job's heartbeats as a stream with ``type`` and ``publish_ts`` columns."""
    HadoopFileSystem(spark).make_folder(settings.heartbeats)
    heartbeats_df = stream_table(
        spark, settings.heartbeats, StructType([ENVELOPE["publish_ts"]])
    )
    return heartbeats_df.withColumn("type", F.lit(HEARTBEAT))


def _epoch_offset_micros(settings: StreamSettings) -> Column:
    """Return the ``event_ts`` offset that shifts a pre-epoch ``earliest_day`` to the epoch, where Spark's watermarks start."""
    return F.lit(
        max((_EPOCH - settings.earliest_day).days, 0)
        * SECONDS_PER_DAY
        * MICROS_PER_SECOND
    )


def union_with_watermark(
    topics: Iterable[DataFrame], settings: StreamSettings, behind_seconds: int = 0
) -> DataFrame:
    """Union streams that have ``type`` and ``publish_ts`` columns, adding a watermarked ``event_ts`` for windowing.

    The watermark lags the job's clock by ``behind_seconds``. Spark checkpoints only the global watermark, so
    after a restart it advances again once every topic has received a message, or on the next heartbeat.
    """
    topics = list(topics)
    is_heartbeat = F.col("type") == HEARTBEAT
    heartbeat_offset = F.when(
        is_heartbeat, settings.lateness_seconds * MICROS_PER_SECOND
    ).otherwise(0)
    event_time = F.timestamp_micros(
        F.unix_micros("publish_ts") + heartbeat_offset + _epoch_offset_micros(settings)
    )
    heartbeats_df = heartbeats(topics[0].sparkSession, settings)
    delay = f"{settings.lateness_seconds + behind_seconds} seconds"
    watermarked_dfs = (
        union_by_name(df, heartbeats_df)
        .withColumn("event_ts", event_time)
        .withWatermark("event_ts", delay)
        for df in topics
    )
    # The filter must reference the event time, or predicate pushdown would drop heartbeats before they reach the watermark.
    is_message = F.nullif(
        F.col("type"), F.when(F.isnotnull("event_ts"), HEARTBEAT)
    ).isNotNull()
    return union_by_name(*watermarked_dfs).filter(is_message)


def to_publish_time(event_time: Column | str, settings: StreamSettings) -> Column:
    """Convert an ``event_ts`` value, or a window boundary derived from it, back to publish time."""
    return F.timestamp_micros(
        F.unix_micros(event_time) - _epoch_offset_micros(settings)
    )


@contextmanager
def _use_state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults. A query copies the session config at startup, so they are only needed then."""
    with _query_start_lock:
        unset_keys = [
            key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_CONF[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def start(
    writer: DataStreamWriter, spark: SparkSession, settings: StreamSettings
) -> StreamingQuery:
    """Start a query with the trigger and checkpoint location from ``settings``."""
    if settings.trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{settings.trigger_seconds} seconds")
    with _use_state_store_conf(spark):
        return writer.option(
            "checkpointLocation", f"{settings.checkpoint}/progress"
        ).start()


def start_parquet_sink(
    df: DataFrame, output_path: str, settings: StreamSettings
) -> StreamingQuery:
    """Append a stream exactly once to a Parquet table that has no other writer."""
    require_settings(output=output_path)
    return start(
        df.writeStream.format("parquet").option("path", output_path),
        df.sparkSession,
        settings,
    )


def await_queries(queries: StreamingQuery | Iterable[StreamingQuery]) -> None:
    """Block until a job's queries terminate. If one fails, stop the others and raise its error."""
    running = [queries] if isinstance(queries, StreamingQuery) else list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


def run_to_completion(
    spark: SparkSession,
    start_job: Callable[[], StreamingQuery],
    settings: StreamSettings,
) -> None:
    """Process all of a bounded input in micro-batches, then close the remaining windows with a final heartbeat."""
    await_queries(start_job())
    send_heartbeat(spark, settings, END_OF_TIME)
    await_queries(start_job())
