import pytest

from aidmatch.cli import main
from aidmatch.jobs.archive import read_archive
from aidmatch.jobs.directory import contact_directory
from aidmatch.plans import sql
from aidmatch.plans.catalog import QUERIES
from aidmatch.streaming.boards import phone_board
from tests.compare import assert_rows_equal, collect_rows, run_sql


def run(command: str, *arguments: str, **options: object) -> None:
    main(
        [
            command,
            *arguments,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_cli_runs_pipeline_end_to_end(spark, tmp_path, awkward_dir, capsys):
    def get_table_path(name: str) -> str:
        return f"{awkward_dir}/{name}.parquet"

    topics = {"requests": tmp_path / "requests", "offers": tmp_path / "offers"}
    form_inputs = {
        name: get_table_path(name)
        for name in ("registrations", "cities", "need_labels")
    }
    results_dir = tmp_path / "results"
    call_inputs = {
        "request_calls": get_table_path("feed_requests"),
        "offer_calls": get_table_path("feed_offers"),
        "cities": get_table_path("cities"),
    }
    run("calls", "--once", checkpoint=tmp_path / "calls", **call_inputs, **topics)
    run(
        "form",
        "--once",
        rejected=tmp_path / "rejected",
        checkpoint=tmp_path / "form",
        **form_inputs,
        **topics,
    )
    run(
        "match",
        "--once",
        results=results_dir,
        checkpoint=tmp_path / "matcher",
        **topics,
    )
    run("heartbeat", checkpoint=tmp_path / "matcher", until="2025-06-01T00:00")
    run(
        "match",
        "--once",
        results=results_dir,
        checkpoint=tmp_path / "matcher",
        **topics,
    )

    run("replay", output=tmp_path / "replays", **topics)
    replay_dir = capsys.readouterr().out.strip()
    matched_df, unmatched_df = (
        spark.read.parquet(f"{results_dir}/{name}") for name in ("matched", "unmatched")
    )
    assert_rows_equal(
        spark.read.parquet(f"{replay_dir}/matched"), collect_rows(matched_df)
    )
    assert_rows_equal(
        spark.read.parquet(f"{replay_dir}/unmatched"), collect_rows(unmatched_df)
    )

    run(
        "boards",
        "--once",
        results=results_dir,
        output=tmp_path / "boards",
        checkpoint=tmp_path / "following",
    )
    run("compact", "phones", table=tmp_path / "boards/phones")
    assert (
        phone_board(spark, f"{tmp_path}/boards/phones")
        .lookup("+34-900900900")
        .first()
        .status
        == "both"
    )
    run("search", "+34-900900900", results=results_dir, rows=3)
    assert capsys.readouterr().out.count("+34-900900900") >= 4

    run("archive", results=results_dir, output=tmp_path / "archive")
    run("archive", results=results_dir, output=tmp_path / "archive", day="2025-03-04")
    assert read_archive(spark, f"{tmp_path}/archive").count() == unmatched_df.count()
    run(
        "directory",
        registrations=get_table_path("registrations"),
        output=tmp_path / "directory",
        through="2025-03-04",
    )
    assert contact_directory(spark, f"{tmp_path}/directory").progress() == {
        "through": "2025-03-04"
    }


def test_monitor_consumes_deduplicated_topics(spark, tmp_path, awkward_dir):
    raw_topics = {
        side: f"{awkward_dir}/{side.removesuffix('s')}_messages.parquet"
        for side in ("requests", "offers")
    }
    deduped_topics = {
        "requests": tmp_path / "clean/affected",
        "offers": tmp_path / "clean/volunteer",
    }
    run(
        "dedupe",
        "--once",
        output=tmp_path / "clean",
        checkpoint=tmp_path / "dedupe",
        **raw_topics,
    )
    run("heartbeat", checkpoint=tmp_path / "monitor")
    run(
        "monitor",
        "throughput",
        "--once",
        output=tmp_path / "minutes",
        checkpoint=tmp_path / "monitor",
        **deduped_topics,
    )
    delivery_count = (
        spark.read.parquet(f"{tmp_path}/minutes").groupBy().sum("deliveries").first()[0]
    )
    assert (
        delivery_count
        == run_sql(
            awkward_dir, sql.build_statement("stream_drop_redeliveries")
        ).num_rows
    )


def test_invalid_deliveries_are_reported_and_recovered(spark, tmp_path, awkward_dir):
    raw_topics = {
        side: f"{awkward_dir}/{side.removesuffix('s')}_messages.parquet"
        for side in ("requests", "offers")
    }
    run(
        "minutes",
        "--once",
        output=tmp_path / "minutes",
        checkpoint=tmp_path / "report",
        **raw_topics,
    )
    assert (
        spark.read.parquet(f"{tmp_path}/minutes/report").filter("invalid > 0").count()
        > 0
    )

    results_dir = tmp_path / "results"
    retry_topics = {"requests": tmp_path / "requests", "offers": tmp_path / "offers"}
    run(
        "match",
        "--once",
        "--by-arrival",
        results=results_dir,
        checkpoint=tmp_path / "matcher",
        **raw_topics,
    )
    run(
        "recover",
        "--once",
        results=results_dir,
        output=tmp_path / "repairs",
        checkpoint=tmp_path / "recovery",
        **retry_topics,
    )
    output_counts = [
        spark.read.parquet(f"{tmp_path}/repairs/{table}").count()
        for table in ("recovered", "quarantine")
    ]
    assert (
        all(output_counts)
        and sum(output_counts)
        == spark.read.parquet(f"{results_dir}/quarantine").count()
    )


def test_lists_every_query_with_description(capsys):
    run("list")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys() and all(
        description.endswith(".") for description in descriptions.values()
    )


def test_exits_on_missing_required_options(capsys):
    with pytest.raises(SystemExit):
        run("match", requests="somewhere")
    assert "--offers, --results, --checkpoint" in capsys.readouterr().err
