"""Per-minute report of usable, invalid and late deliveries for each topic.

A watermark would drop the late rows that this report needs to count, so counts for open windows are stored
in a small state table instead, and every delivery is accounted for.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aidmatch.functions.clock import period_end, period_index, period_start
from aidmatch.operators.frames import union_by_name
from aidmatch.operators.messages import decode
from aidmatch.sources.tables import read_table, spread
from aidmatch.sources.topics import require_settings
from aidmatch.streaming.clocks import BacklogCheck, SlowerTopicClock, first_open
from aidmatch.streaming.runtime import HEARTBEAT, StreamSettings, heartbeats
from aidmatch.streaming.sinks import MicroBatch, append_each_batch

_COUNT_COLUMNS = ("usable", "invalid", "late")


def start_minute_report(
    topics: Mapping[str, DataFrame],
    output_dir: str,
    settings: StreamSettings,
    backlog_check: BacklogCheck | None = None,
) -> StreamingQuery:
    """Append one row per topic and minute to ``<output_dir>/report``, exactly once, when the window closes.

    A delivery received at or after the end of its minute is ``late`` regardless of its content, and is written
    to ``<output_dir>/late`` with its raw payload. A window stays open for a further ``settings.lateness_seconds``.
    Deliveries arriving after that are counted in ``<output_dir>/corrections``, so the report and the
    corrections together reconcile with the input.
    """
    require_settings(output=output_dir)
    clock = SlowerTopicClock(settings, holds_later=backlog_check)
    is_late = F.col("received_ts") >= period_end(period_index("publish_ts"))
    is_valid = F.isnull("reason")

    def process_batch(batch: MicroBatch) -> dict[str, DataFrame]:
        by_minute = decode(spread(batch.rows, "message_id"), ()).groupBy(
            "type", period_start(period_index("publish_ts")).alias("window_start")
        )
        conditions = zip(
            _COUNT_COLUMNS,
            (~is_late & is_valid, ~is_late & ~is_valid, is_late),
            strict=True,
        )
        counts_df = by_minute.agg(
            *(F.count_if(condition).alias(name) for name, condition in conditions),
            F.max("publish_ts"),
        )
        counts_df = batch.keep(
            counts_df.toDF("type", "window_start", *_COUNT_COLUMNS, "publish_ts"),
            "counts",
        )
        clock_metrics = counts_df.agg(*clock.readings()).first().asDict()
        since = first_open(batch)
        until = clock.advance(batch, clock_metrics)
        minute = period_index("window_start")

        new_counts_df = counts_df.filter(F.col("type") != HEARTBEAT).drop("publish_ts")
        previous_dfs = (
            [
                read_table(
                    new_counts_df.sparkSession,
                    batch.previous.path("open"),
                    new_counts_df.schema,
                )
            ]
            if batch.previous
            else []
        )
        sum_exprs = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        totals_df = (
            union_by_name(new_counts_df.filter(minute >= since), *previous_dfs)
            .groupBy("type", "window_start")
            .agg(*sum_exprs)
        )
        return {
            "open": totals_df.filter(minute >= until),
            "report": totals_df.filter(minute < until),
            "corrections": new_counts_df.filter(minute < since),
            "late": batch.rows.filter(is_late),
        }

    input_df = union_by_name(*topics.values())
    table_paths = {
        name: f"{output_dir}/{name}" for name in ("report", "corrections", "late")
    }
    return append_each_batch(
        union_by_name(input_df, heartbeats(input_df.sparkSession, settings)),
        process_batch,
        table_paths,
        settings,
    )
