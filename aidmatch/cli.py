"""Command-line interface. Run ``python -m aidmatch <command>``, or pass ``__main__.py`` to ``spark-submit``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aidmatch import schemas
from aidmatch.functions.clock import SECONDS_PER_MINUTE
from aidmatch.jobs import archive
from aidmatch.jobs.directory import contact_directory, update_directory
from aidmatch.jobs.replay import replay
from aidmatch.operators.matching import DEFAULT_RETRY_POLICY, RetryPolicy
from aidmatch.plans.catalog import QUERIES
from aidmatch.reports import searches
from aidmatch.session import get_session
from aidmatch.sources.scratch import release_scratch
from aidmatch.sources.tables import (
    read_matched,
    read_table,
    read_unmatched,
    stream_result,
    stream_table,
)
from aidmatch.sources.topics import Topics
from aidmatch.streaming import boards
from aidmatch.streaming.clocks import keep_time
from aidmatch.streaming.intake import (
    start_call_intake,
    start_form_intake,
    start_recovery,
    start_deduplication,
)
from aidmatch.streaming.matcher import MatcherOutputs, start_matcher_from_folders
from aidmatch.streaming.minutes import start_minute_report
from aidmatch.streaming.monitors import MONITORS
from aidmatch.streaming.runtime import (
    StreamSettings,
    start_parquet_sink,
    send_heartbeat,
    await_queries,
)

Options = argparse.Namespace

_PATHS = {
    "requests": "the request topic",
    "offers": "the offer topic",
    "results": "the folder with the matched and unmatched tables",
    "checkpoint": "the job's own shared folder; start on it again to resume",
    "output": "where to write",
    "registrations": "the table of form submissions",
    "cities": "the table of cities",
    "need-labels": "the table of the form's choices",
    "rejected": "the table for refused registrations",
    "request-calls": "the log of calls for help",
    "offer-calls": "the log of offers",
    "data": "a folder with one <name>.parquet per table",
    "table": "the table's folder",
}
_KEYED_TABLE_FACTORIES = {
    "phones": boards.phone_board,
    "centres": boards.alert_centres,
    "directory": contact_directory,
}


def _build_topics(options: Options) -> Topics:
    return Topics(options.requests, options.offers)


def _build_retry_policy(options: Options) -> RetryPolicy:
    return RetryPolicy(options.window_seconds, options.max_attempts)


def _build_stream_settings(
    options: Options, lateness_seconds: int = 0
) -> StreamSettings:
    return StreamSettings(
        options.checkpoint,
        lateness_seconds,
        None if options.once else options.trigger_seconds,
    )


def _build_event_time_settings(options: Options) -> StreamSettings:
    return replace(
        _build_stream_settings(options, options.lateness_seconds),
        idle_seconds=options.idle_seconds,
    )


def _show_rows(df: DataFrame, options: Options) -> None:
    df.show(options.rows, truncate=60)


def _match(spark: SparkSession, options: Options) -> None:
    """Match requests with offers from the streaming topics and append to the result tables."""
    topics = _build_topics(options)
    outputs = MatcherOutputs.under(options.results, options.retries, options.logs)
    settings = _build_event_time_settings(options)
    policy = _build_retry_policy(options)
    query = start_matcher_from_folders(
        spark,
        topics,
        outputs,
        settings,
        policy,
        options.files_per_batch,
        options.by_arrival,
    )
    keep_time(spark, query, settings, policy.window_seconds * policy.max_attempts)


def _heartbeat(spark: SparkSession, options: Options) -> None:
    """Mark a streaming job's topics as complete up to a timestamp, so that its windows close."""
    until = options.until or datetime.now(UTC)
    send_heartbeat(
        spark,
        StreamSettings(options.checkpoint),
        until if until.tzinfo else until.replace(tzinfo=UTC),
    )


def _replay(spark: SparkSession, options: Options) -> None:
    """Rebuild the result tables from stored topics and print the output directory."""
    print(
        replay(
            spark, _build_topics(options), options.output, _build_retry_policy(options)
        ).folder
    )


def _form(spark: SparkSession, options: Options) -> None:
    """Validate registrations as they arrive and publish them to the topics."""
    registrations_df = stream_table(
        spark, options.registrations, schemas.REGISTRATIONS, options.files_per_batch
    )
    cities_df = read_table(spark, options.cities, schemas.CITIES)
    labels_df = read_table(spark, options.need_labels, schemas.NEED_LABELS)
    settings = _build_stream_settings(options)
    await_queries(
        start_form_intake(
            registrations_df,
            cities_df,
            labels_df,
            _build_topics(options),
            options.rejected,
            settings,
        )
    )


def _calls(spark: SparkSession, options: Options) -> None:
    """Stream the call desk logs and publish each call to the topics once."""
    requests_df = stream_table(
        spark, options.request_calls, schemas.REQUEST_CALLS, options.files_per_batch
    )
    offers_df = stream_table(
        spark, options.offer_calls, schemas.OFFER_CALLS, options.files_per_batch
    )
    cities_df = read_table(spark, options.cities, schemas.CITIES)
    await_queries(
        start_call_intake(
            requests_df,
            offers_df,
            cities_df,
            _build_topics(options),
            _build_stream_settings(options),
        )
    )


def _recover(spark: SparkSession, options: Options) -> None:
    """Repair quarantined messages that only have serialization errors and republish them to the topics."""
    quarantine_path = MatcherOutputs.under(options.results).quarantine
    quarantined_df = stream_result(
        spark, quarantine_path, schemas.QUARANTINE, options.files_per_batch
    )
    if options.output.rstrip("/") == options.results.rstrip("/"):
        raise ValueError(
            "the output must be another folder than the results, or the job would read its own rows"
        )
    await_queries(
        start_recovery(
            quarantined_df,
            _build_topics(options),
            options.output,
            _build_stream_settings(options),
        )
    )


def _minutes(spark: SparkSession, options: Options) -> None:
    """Report valid, invalid and late message counts per topic and minute."""
    topics = _build_topics(options)
    settings = _build_event_time_settings(options)
    streams = topics.stream(spark, options.files_per_batch)
    has_later_messages = partial(topics.holds_later, spark)
    keep_time(
        spark,
        start_minute_report(streams, options.output, settings, has_later_messages),
        settings,
        SECONDS_PER_MINUTE,
    )


def _dedupe(spark: SparkSession, options: Options) -> None:
    """Deduplicate the topics into <output>/affected and <output>/volunteer."""
    streams = _build_topics(options).stream(spark, options.files_per_batch)
    output_topics = Topics.under(options.output)
    await_queries(
        start_deduplication(
            streams,
            output_topics,
            _build_stream_settings(options),
            options.memory_seconds,
        )
    )


def _monitor(spark: SparkSession, options: Options) -> None:
    """Run a streaming monitor on the topics and append each window to a table once it closes."""
    settings = _build_stream_settings(options, options.lateness_seconds)
    monitor_df = MONITORS[options.name](
        _build_topics(options).stream(spark, options.files_per_batch), settings
    )
    await_queries(start_parquet_sink(monitor_df, options.output, settings))


def _boards(spark: SparkSession, options: Options) -> None:
    """Incrementally update the phone board and the alert centres from the result tables."""
    results = MatcherOutputs.under(options.results)
    settings = _build_stream_settings(options)
    matched_df = stream_result(
        spark, results.matched, schemas.MATCHED, options.files_per_batch
    )
    unmatched_df = stream_result(
        spark, results.unmatched, schemas.UNMATCHED, options.files_per_batch
    )
    phones_query = boards.start_phone_board(
        matched_df, unmatched_df, f"{options.output}/phones", settings.part("phones")
    )
    centres_query = boards.start_alert_centres(
        unmatched_df, f"{options.output}/centres", settings.part("centres")
    )
    await_queries([phones_query, centres_query])


def _compact(spark: SparkSession, options: Options) -> None:
    """Compact a board or the contact directory into a new base snapshot and print the obsolete folders."""
    table = _KEYED_TABLE_FACTORIES[options.kind](spark, options.table)
    table.compact()
    print(*table.obsolete_folders(), sep="\n")


def _archive(spark: SparkSession, options: Options) -> None:
    """Archive the unmatched table partitioned by day, or overwrite a single day's partition."""
    unmatched_df = read_table(
        spark, MatcherOutputs.under(options.results).unmatched, schemas.UNMATCHED
    )
    if options.day:
        archive.overwrite_day_partition(unmatched_df, options.output, options.day)
    else:
        archive.write_archive(unmatched_df, options.output)


def _directory(spark: SparkSession, options: Options) -> None:
    """Upsert registrations through a given day into the contact directory."""
    registrations_df = read_table(spark, options.registrations, schemas.REGISTRATIONS)
    update_directory(
        contact_directory(spark, options.output), registrations_df, options.through
    )


def _search(spark: SparkSession, options: Options) -> None:
    """Show the matched pairs and expired records for a phone number."""
    results = MatcherOutputs.under(options.results)
    _show_rows(
        searches.pairs_for_phone(read_matched(spark, results.matched), options.phone),
        options,
    )
    _show_rows(
        searches.expired_for_phone(
            read_unmatched(spark, results.unmatched), options.phone
        ),
        options,
    )


def _query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query on a data directory, and show the first rows or write the full result."""
    result_df = QUERIES[options.name](spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        _show_rows(result_df, options)


def _build_parser() -> argparse.ArgumentParser:
    stream_args, lateness_args, idle_args, retry_args, display_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    stream_args.add_argument(
        "--once", action="store_true", help="work off what has arrived, then stop"
    )
    stream_args.add_argument(
        "--trigger-seconds", type=int, default=10, help="time between micro-batches"
    )
    stream_args.add_argument(
        "--files-per-batch",
        type=int,
        help="most input files per source and micro-batch",
    )
    lateness_args.add_argument(
        "--lateness-seconds",
        type=int,
        default=0,
        help="how long a window stays open after its end",
    )
    default_idle_seconds = StreamSettings.idle_seconds
    idle_args.add_argument(
        "--idle-seconds",
        type=int,
        default=default_idle_seconds,
        help="how long to wait for a quiet topic",
    )
    retry_args.add_argument(
        "--window-seconds", type=int, default=DEFAULT_RETRY_POLICY.window_seconds
    )
    retry_args.add_argument(
        "--max-attempts", type=int, default=DEFAULT_RETRY_POLICY.max_attempts
    )
    display_args.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    parser = argparse.ArgumentParser(
        prog="aidmatch", description="Match requests for help with offers of help."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Callable, path_flags: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        for flag in path_flags.split():
            subparser.add_argument(
                f"--{flag}", required=True, metavar="PATH", help=_PATHS[flag]
            )
        return subparser

    match_parser = add_command(
        "match",
        _match,
        "requests offers results checkpoint",
        stream_args,
        lateness_args,
        idle_args,
        retry_args,
    )
    match_parser.add_argument(
        "--retries", action="store_true", help="also publish every retry"
    )
    match_parser.add_argument(
        "--logs", action="store_true", help="also log every outcome by message id"
    )
    match_parser.add_argument(
        "--by-arrival",
        action="store_true",
        help="let the first delivery past a window close it",
    )
    heartbeat_parser = add_command("heartbeat", _heartbeat, "checkpoint")
    heartbeat_parser.add_argument(
        "--until",
        type=datetime.fromisoformat,
        help="UTC unless it has an offset; default now",
    )
    add_command("replay", _replay, "requests offers output", retry_args)
    add_command(
        "form",
        _form,
        "registrations cities need-labels requests offers rejected checkpoint",
        stream_args,
    )
    add_command(
        "calls",
        _calls,
        "request-calls offer-calls cities requests offers checkpoint",
        stream_args,
    )
    add_command(
        "recover", _recover, "results requests offers output checkpoint", stream_args
    )
    add_command(
        "minutes",
        _minutes,
        "requests offers output checkpoint",
        stream_args,
        lateness_args,
        idle_args,
    )
    dedupe_parser = add_command(
        "dedupe", _dedupe, "requests offers output checkpoint", stream_args
    )
    dedupe_parser.add_argument(
        "--memory-seconds",
        type=int,
        help="how long a message is remembered; default for good",
    )
    monitor_parser = add_command(
        "monitor",
        _monitor,
        "requests offers output checkpoint",
        stream_args,
        lateness_args,
    )
    monitor_parser.add_argument("name", choices=MONITORS)
    add_command("boards", _boards, "results output checkpoint", stream_args)
    add_command("compact", _compact, "table").add_argument(
        "kind", choices=_KEYED_TABLE_FACTORIES
    )
    add_command("archive", _archive, "results output").add_argument(
        "--day", type=date.fromisoformat
    )
    directory_parser = add_command("directory", _directory, "registrations output")
    directory_parser.add_argument(
        "--through",
        type=date.fromisoformat,
        required=True,
        help="the last complete UTC day",
    )
    add_command("search", _search, "results", display_args).add_argument("phone")
    query_parser = add_command("query", _query, "data", display_args)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query_parser.add_argument(
        "--output", metavar="PATH", help="store the result here as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:27}{inspect.getdoc(query)}")
        return
    spark = SparkSession.getActiveSession() or get_session()
    try:
        options.run(spark, options)
    finally:
        release_scratch(spark)
