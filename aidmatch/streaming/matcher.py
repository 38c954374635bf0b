"""Streaming matcher: reads two topics and writes matched pairs, expired records and retries.

Keyed streaming state would put all pending records of a hot key into one task and one state value, so they
are stored in a table instead. Each micro-batch appends its records to that table. If it closes any window,
it runs the batch matching operators, emits the final results, and carries the rest over to the next batch.
Streaming and replay therefore share the same code, and neither depends on batch boundaries.
"""

from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from aidmatch import schemas
from aidmatch.functions.clock import period_index
from aidmatch.operators import matching, messages, outcomes
from aidmatch.operators.frames import union_by_name
from aidmatch.operators.matching import DEFAULT_RETRY_POLICY, MaterializeFn, RetryPolicy
from aidmatch.schemas import ENVELOPE, SIDES
from aidmatch.sources.scratch import materialize, write_and_reload
from aidmatch.sources.tables import BULK_WRITE_OPTIONS, check_schema, read_table, spread
from aidmatch.sources.topics import Topics, require_settings, to_envelopes
from aidmatch.sources.versions import VersionStore
from aidmatch.streaming.clocks import (
    ArrivalClock,
    Clock,
    BacklogCheck,
    SlowerTopicClock,
    first_open,
    with_closing_time,
)
from aidmatch.streaming.runtime import HEARTBEAT, StreamSettings, heartbeats
from aidmatch.streaming.sinks import MicroBatch, append_each_batch

_LOG_TABLES = ("outcomes", "closings")


@dataclass(frozen=True)
class MatcherOutputs:
    """Paths of the tables that the matcher appends to.

    ``refused`` holds pairs with a null key field, ``quarantine`` invalid messages, and ``late`` messages
    whose window had already closed. ``retries`` are optional topics for downstream consumers; the matcher
    retries internally and must not read them. ``outcomes`` optionally logs every pair and expiry by message
    id, and ``closings`` optionally logs when an ``ArrivalClock`` closed windows.
    """

    matched: str
    unmatched: str
    refused: str
    quarantine: str
    late: str
    retries: Topics | None = None
    outcomes: str | None = None
    closings: str | None = None

    def __post_init__(self):
        require_settings(**self.tables)

    @classmethod
    def under(
        cls, folder: str, with_retries: bool = False, with_logs: bool = False
    ) -> "MatcherOutputs":
        """Build the output paths as subdirectories of ``folder``, each named after its output."""
        require_settings(folder=folder)
        paths = (
            f"{folder}/{name}"
            for name in ("matched", "unmatched", "refused", "quarantine", "late")
        )
        log_paths = (f"{folder}/{name}" for name in _LOG_TABLES if with_logs)
        return cls(
            *paths,
            Topics.under(f"{folder}/retries") if with_retries else None,
            *log_paths,
        )

    @property
    def tables(self) -> dict[str, str]:
        paths = {
            name: path
            for name, path in vars(self).items()
            if name != "retries" and (path or name not in _LOG_TABLES)
        }
        return paths | (self.retries.by_side if self.retries else {})


@dataclass(frozen=True)
class _BatchResult:
    """The matching results of one micro-batch and the window range ``[since, until)`` that it closes."""

    settled: DataFrame
    since: int
    until: int
    keep: MaterializeFn

    @property
    def final(self) -> DataFrame:
        """Records whose outcome cannot be changed by later arrivals."""
        return self.settled.filter(F.col("settled") < self.until)

    @property
    def waiting(self) -> DataFrame:
        return self.settled.filter(F.col("settled") >= self.until)


@dataclass(frozen=True)
class _Matcher:
    """Parses each message's ``details`` fields, matches records with ``decide``, and writes the tables from ``hand_out``."""

    details: tuple[str, ...]
    decide: Callable[[DataFrame, RetryPolicy, MaterializeFn], DataFrame]
    hand_out: Callable[[_BatchResult], dict[str, DataFrame]]
    clock: Clock
    policy: RetryPolicy

    def start(
        self, topics: Mapping[str, DataFrame], table_paths: Mapping[str, str]
    ) -> StreamingQuery:
        spark = _get_spark_session(topics)
        settings = self.clock.settings
        latest_version = VersionStore(spark, settings.batches).latest()
        if latest_version and latest_version.notes["policy"] != asdict(self.policy):
            raise ValueError(
                f"the checkpoint's windows were cut under another policy: {latest_version.notes['policy']}"
            )
        input_df = union_by_name(
            *(topics[side] for side in SIDES), heartbeats(spark, settings)
        )
        return append_each_batch(input_df, self._step, table_paths, settings)

    def _sort_in(self, rows: DataFrame) -> DataFrame:
        """Decode and classify a batch's rows. ``aside`` is null for matchable records, otherwise the exclusion reason."""
        exclusion_reason = (
            F.when(F.col("type") == HEARTBEAT, HEARTBEAT)
            .when(F.isnotnull("reason"), "quarantine")
            .when(F.col("too_late"), "late")
        )
        decoded_df = messages.decode(rows, self.details)
        # Only excluded rows need their raw payload.
        return decoded_df.withColumn("aside", exclusion_reason).withColumn(
            "value", F.when(F.isnotnull("aside"), F.col("value"))
        )

    def _contents(self, batch: MicroBatch) -> list[Column]:
        """Build aggregates over ``_sort_in`` output: flags for quarantined and late rows, and the earliest window so far."""
        arrival_window = F.when(F.isnull("aside"), self.policy.arrival())
        previous_earliest = F.lit(batch.before.get("earliest"))
        exclusion_flags = (
            F.bool_or(F.col("aside") == name).alias(name)
            for name in ("quarantine", "late")
        )
        return [
            *exclusion_flags,
            F.least(F.min(arrival_window), previous_earliest).alias("earliest"),
        ]

    def _step(self, batch: MicroBatch) -> dict[str, DataFrame]:
        # Repartition first: counting partitions after the clock's join would rerun that join's stages.
        marked_df, clock_tables = self.clock.mark_late(
            batch, spread(batch.rows, "message_id")
        )
        # Both observations are collected during the write. They hold only min/max values, so task retries cannot change them.
        clock_metrics = Observation()
        content_metrics = Observation()
        decoded_df = (
            self._sort_in(marked_df)
            .observe(clock_metrics, *self.clock.readings())
            .observe(content_metrics, *self._contents(batch))
        )
        arrived_df = write_and_reload(
            decoded_df, batch.own.path("arrived"), **BULK_WRITE_OPTIONS
        )
        since = first_open(batch)
        until = self.clock.advance(batch, clock_metrics.get, **clock_tables)
        excluded_tables = {
            "quarantine": messages.invalid_deliveries(
                arrived_df.filter(F.col("aside") == "quarantine")
            ),
            "late": arrived_df.filter(F.col("aside") == "late").select(
                "type", *ENVELOPE.names
            ),
        }
        output_dfs = clock_tables | {
            name: df
            for name, df in excluded_tables.items()
            if content_metrics.get[name]
        }
        earliest_window = content_metrics.get["earliest"]

        # Pending records are stored in one table per retained batch.
        retained_tables = batch.before.get("retained", {}) | {batch.own.name: "arrived"}
        batch.notes.update(
            policy=asdict(self.policy),
            retained=retained_tables,
            earliest=earliest_window,
        )
        if until == since or (earliest_window is not None and until <= earliest_window):
            return output_dfs
        batch.notes["retained"] = {batch.own.name: "waiting"}
        records_df = _read_valid_records(
            arrived_df.sparkSession.read.schema(arrived_df.schema),
            self.clock.settings,
            retained_tables,
        )
        settled_df = batch.keep(
            self.decide(records_df, self.policy, batch.keep), "settled"
        )
        batch_result = _BatchResult(settled_df, since, until, batch.keep)
        null_columns = dict.fromkeys(("reason", "aside"), F.lit(None).cast("string"))
        output_dfs["waiting"] = batch_result.waiting.select(
            records_df.columns
        ).withColumns(null_columns)
        return output_dfs | self.hand_out(batch_result)


def _read_valid_records(
    reader: DataFrameReader,
    settings: StreamSettings,
    retained_tables: Mapping[str, str],
) -> DataFrame:
    df = reader.parquet(
        *(
            f"{settings.batches}/{batch}/{table}"
            for batch, table in retained_tables.items()
        )
    )
    return messages.valid_records(df.filter(F.isnull("aside")))


def _get_spark_session(topics: Mapping[str, DataFrame]) -> SparkSession:
    require_settings(**{f"{side} topic": topics.get(side) for side in SIDES})
    return topics[schemas.REQUEST].sparkSession


def _build_pairs_and_log(
    batch_result: _BatchResult, policy: RetryPolicy
) -> dict[str, DataFrame]:
    """Build the matched pairs, refused pairs and outcome log, grouping the matched records only once."""
    pairs_df = outcomes.explode_pairs(
        batch_result.keep(
            outcomes.build_matched_tiles(batch_result.final, with_ids=True), "tiles"
        )
    )
    projected_df = pairs_df.select(schemas.MATCHED.names)
    has_complete_key = messages.has_complete_key()
    return {
        "matched": projected_df.filter(has_complete_key),
        "refused": projected_df.filter(~has_complete_key),
        "outcomes": outcomes.outcome_log(batch_result.final, policy, pairs_df),
    }


def start_matcher(
    topics: Mapping[str, DataFrame],
    outputs: MatcherOutputs,
    settings: StreamSettings,
    policy: RetryPolicy = DEFAULT_RETRY_POLICY,
    by_arrival: bool = False,
    holds_later: BacklogCheck | None = None,
) -> StreamingQuery:
    """Match one stream of tagged deliveries per side, with retries, and append the results to ``outputs``.

    Missing tables are created and existing rows are preserved. After a stop or a failure, the same call
    resumes with the pending records and their attempt counts, without losing or duplicating rows.

    Windows are closed by a ``SlowerTopicClock``, which waits for a topic with a backlog, or by an
    ``ArrivalClock`` if ``by_arrival`` is set. An idle topic blocks neither.
    """

    def build_outputs(batch_result: _BatchResult) -> dict[str, DataFrame]:
        if outputs.outcomes:
            output_dfs = _build_pairs_and_log(batch_result, policy)
        else:
            output_dfs = {
                "matched": outcomes.matched_rows(batch_result.final),
                "refused": outcomes.null_key_pairs(batch_result.final),
            }
        output_dfs["unmatched"] = outcomes.unmatched_rows(batch_result.final, policy)
        if outputs.retries:
            retries_df = outcomes.retries(
                batch_result.settled, policy, batch_result.since, batch_result.until
            )
            output_dfs |= {
                side: to_envelopes(
                    retries_df.filter(F.col("type") == side), "message_id", "retry_ts"
                )
                for side in SIDES
            }
        return output_dfs

    spark = _get_spark_session(topics)
    check_schema(spark, outputs.matched, schemas.MATCHED)
    check_schema(spark, outputs.unmatched, schemas.UNMATCHED)
    window_seconds = policy.window_seconds
    clock = (
        ArrivalClock(settings, window_seconds)
        if by_arrival
        else SlowerTopicClock(settings, window_seconds, holds_later)
    )
    return _Matcher(
        messages.DETAIL_FIELDS, matching.fates, build_outputs, clock, policy
    ).start(topics, outputs.tables)


def start_matcher_from_folders(
    spark: SparkSession,
    topics: Topics,
    outputs: MatcherOutputs,
    settings: StreamSettings,
    policy: RetryPolicy = DEFAULT_RETRY_POLICY,
    files_per_batch: int | None = None,
    by_arrival: bool = False,
) -> StreamingQuery:
    """Run ``start_matcher`` on topic directories. An output must not also be an input, or its rows would be re-ingested."""
    require_settings(topics=topics, outputs=outputs, settings=settings)
    overlapping_paths = {path.rstrip("/") for path in topics.by_side.values()} & {
        path.rstrip("/") for path in outputs.tables.values()
    }
    if overlapping_paths:
        raise ValueError(
            f"the matcher would read its own output: {sorted(overlapping_paths)}"
        )
    if by_arrival and files_per_batch:
        raise ValueError(
            "a limit on the files of each topic would take the two out of their order of arrival"
        )
    streams = topics.stream(spark, files_per_batch)
    return start_matcher(
        streams,
        outputs,
        settings,
        policy,
        by_arrival,
        partial(topics.holds_later, spark),
    )


def start_single_attempt(
    topics: Mapping[str, DataFrame],
    output: str,
    settings: StreamSettings,
    policy: RetryPolicy = DEFAULT_RETRY_POLICY,
) -> StreamingQuery:
    """Match each record within its own window only, and append the tagged outcomes to ``<output>/outcomes``.

    Invalid and late messages go to ``<output>/quarantine`` and ``<output>/late``.
    """
    require_settings(output=output)
    table_paths = {
        name: f"{output}/{name}" for name in ("outcomes", "quarantine", "late")
    }

    def build_outputs(batch_result: _BatchResult) -> dict[str, DataFrame]:
        return {"outcomes": outcomes.attempt_log(batch_result.final, policy)}

    clock = SlowerTopicClock(settings, policy.window_seconds)
    return _Matcher((), matching.first_attempt, build_outputs, clock, policy).start(
        topics, table_paths
    )


def read_waiting_records(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    """Read the records still pending after the matcher's latest batch. They appear in neither result table."""
    latest_version = VersionStore(spark, settings.batches).latest()
    if latest_version is None:
        raise ValueError(
            f"no matcher has completed a batch under {settings.checkpoint}"
        )
    return _read_valid_records(
        spark.read.option("mergeSchema", True),
        settings,
        latest_version.notes["retained"],
    )


def read_timed_outcomes(
    spark: SparkSession,
    outputs: MatcherOutputs,
    policy: RetryPolicy = DEFAULT_RETRY_POLICY,
) -> DataFrame:
    """Read each pair, expiry and late record logged by a ``by_arrival`` matcher, with its window's closing time.

    Late records are assigned to the window of their publish time. ``closed_ts`` is null for windows closed only by a heartbeat.
    """
    require_settings(outcomes=outputs.outcomes, closings=outputs.closings)
    deliveries_df = read_table(
        spark, outputs.late, StructType(list(ENVELOPE)).add("type", "string")
    )
    late_df = messages.parse_deliveries(deliveries_df, ()).withColumn(
        "settled", policy.arrival()
    )
    late_df = materialize(
        outcomes.unpaired_outcome_log(late_df, policy, F.lit("late")), "late"
    )
    outcomes_df = union_by_name(spark.read.parquet(outputs.outcomes), late_df)
    outcomes_df = outcomes_df.withColumn(
        "window", period_index("window_start", policy.window_seconds)
    )
    window_counts_df = materialize(
        outcomes_df.groupBy("window").agg(F.count("*").alias("rows")), "windows"
    )
    return with_closing_time(
        outcomes_df, window_counts_df, spark.read.parquet(outputs.closings)
    ).drop("window")
