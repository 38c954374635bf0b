"""Tests for physical plan properties that determine whether a query scales to a large cluster."""

import io
import re
from collections import defaultdict
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from aidmatch.operators import matching, outcomes, skew
from aidmatch.plans.catalog import QUERIES
from aidmatch.reports import searches, service
from aidmatch.schemas import MATCH_KEY, OFFER, REQUEST
from aidmatch.sources.folder import DataFolder
from aidmatch.sources.scratch import materialize
from aidmatch.sources.tables import spread
from tests import awkward
from tests.ahead import run_cases
from tests.build import time_at, make_delivery, write_tables
from tests.compare import assert_rows_equal, collect_rows

SALTED_JOIN_QUERIES = (
    "match_with_retries",
    "match_outcomes",
    "wait_time_percentiles",
    "watermark_losses",
    "matched_by_phone",
    "unmatched_by_phone",
    "phone_status_any_spelling",
    "status_at_search_time",
    "duplicate_registrants",
    "aid_networks",
    "resolve_households",
    "helper_rank",
)
SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}
EMPTY_INPUT_ROW_COUNTS = {"retry_policy_sweep": 9, "result_table_checks": 14}


def get_explain_output(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def get_max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def create_single_key_df(spark, records: int, minutes: int) -> DataFrame:
    row_id = F.col("id")
    return spark.range(records).select(
        F.when(row_id % 2 == 0, REQUEST).otherwise(OFFER).alias("type"),
        row_id.alias("message_id"),
        F.timestamp_seconds(F.floor(row_id * 60 * minutes / records)).alias(
            "publish_ts"
        ),
        *(F.lit("hot").alias(name) for name in MATCH_KEY),
        F.lit(0).cast("long").alias("processed"),
    )


@pytest.fixture(scope="module")
def runs_without_input(request, spark, empty_dir):
    """Run each query on empty tables, capturing its row count and the plans of its result and Parquet writes."""
    plans = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def capture_plan(df: DataFrame) -> None:
        plans[df.sparkSession.conf.get("tests.query")].append(
            df._jdf.queryExecution().toString()
        )

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        capture_plan(writer._df)
        original_write(writer, path)

    def run_query(query: str) -> tuple[int, str]:
        session = spark.newSession()
        session.conf.set("tests.query", query)
        result_df = QUERIES[query](session, empty_dir)
        capture_plan(result_df)
        return len(result_df.collect()), "\n".join(plans[query])

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        return run_cases(request, run_query, "query")


def test_filters_and_projections_are_pushed_down(spark, sample_dir):
    pairs_df = searches.pairs_for_phone(
        DataFolder(spark, sample_dir)["matched_history"], "1"
    )
    assert (
        "Or(EqualTo(affected_phone,1),EqualTo(volunteer_phone,1))"
        in get_explain_output(pairs_df, "formatted")
    )
    centroid_plan = get_explain_output(
        QUERIES["alert_centroid"](spark, sample_dir), "formatted"
    )
    assert (
        "PushedFilters: [IsNotNull(affected_latitude), IsNotNull(affected_longitude)]"
        in centroid_plan
    )
    assert (
        "ReadSchema: struct<affected_latitude:double,affected_longitude:double>"
        in centroid_plan
    )
    for query in ("watermark_losses", "approx_delivery_delays"):
        assert "value:binary" not in get_explain_output(
            QUERIES[query](spark, sample_dir), "formatted"
        )


def test_filters_do_not_duplicate_json_parsing(spark, sample_dir):
    filtered_df = QUERIES["parse_messages"](spark, sample_dir).filter(
        "city = 'x' AND latitude > 0"
    )
    assert get_explain_output(filtered_df).count("from_json(StructField(city") == 1


def test_spread_repartitions_only_inputs_with_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert "Exchange" not in get_explain_output(
        spread(spark.range(100, numPartitions=parallelism), "id")
    )
    assert spread(
        spark.range(100, numPartitions=1), "id"
    ).rdd.getNumPartitions() == min(parallelism, 4)


def test_policy_sweep_reuses_shuffle_and_runs_shortest_window_policies_in_separate_tasks(
    spark,
):
    sweep_df = service.policy_sweep(
        create_single_key_df(spark, records=1_000, minutes=100)
    )
    assert len(sweep_df.collect()) == 9
    final_plan = get_explain_output(sweep_df).partition("== Initial Plan ==")[0]
    assert (
        sorted(re.findall(r"(\w*Exchange) .*REPARTITION", final_plan))
        == ["Exchange"] + ["ReusedExchange"] * 5
    )
    assert all(f"inline([[30,{attempts}]])" in final_plan for attempts in (1, 7, 15))


def test_policy_sweep_shuffles_only_grouping_keys_and_counts(spark):
    sweep_df = service.policy_sweep(
        materialize(create_single_key_df(spark, records=1_000, minutes=100), "records")
    )
    shuffle_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: .*REPARTITION",
        get_explain_output(sweep_df, "formatted"),
    )
    columns = {
        name
        for column_list in shuffle_inputs
        for name in re.findall(r"(\w+)#", column_list)
    }
    assert columns == {
        "city",
        "necessity",
        "disponibility",
        "_request",
        "_window",
        "processed",
        "count",
    }


def test_hot_key_aggregates_to_few_cohorts_without_partition_skew(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    records_df = materialize(
        create_single_key_df(spark, records=200_000, minutes=100), "hot"
    )
    assert matching.aggregate_cohorts(records_df).count() == 200
    assert get_max_partition_share(matching.fates(records_df)) < 0.25


@pytest.mark.parametrize(
    "changes",
    [{}, {"message_id": "1", "city": "string(NULL)"}],
    ids=["plain", "null key copies"],
)
def test_large_match_group_pairs_are_distributed_across_partitions(spark, changes):
    records_df = create_single_key_df(spark, records=8_000, minutes=1).withColumns(
        {name: F.expr(expr) for name, expr in changes.items()}
    )
    outcomes_df = materialize(matching.fates(records_df), "hot")
    pairs_df = outcomes.build_pairs(outcomes_df, ["message_id"], ["type"])
    assert pairs_df.count() == 4_000**2 and get_max_partition_share(pairs_df) < 0.25


def test_hot_key_is_salted_even_when_its_rows_are_duplicates(spark, configure):
    configure({**SHUFFLE_JOIN_CONF, "spark.sql.shuffle.partitions": "32"})
    join_key = F.when(F.col("id") % 3 != 0, F.col("id") % 100_000).alias("key")
    skewed_df = spark.range(3_000_000, numPartitions=32).select(join_key)
    lookup_df = spark.range(100_000).select(join_key).distinct()
    joined_df = skew.look_up(
        skewed_df, lookup_df.withColumn("known", F.lit(True)), ["key"], "left"
    )
    assert joined_df.filter("key IS NULL AND known").count() == 1_000_000
    assert (
        get_max_partition_share(joined_df.filter(F.col("known") | F.isnull("known")))
        < 0.1
    )


@pytest.fixture(scope="module")
def flooded_dir(tmp_path_factory) -> str:
    """Write the edge-case tables, skewed so that duplicates of one request make up a third of all messages."""
    tables = awkward.tables()
    tables["request_messages"] += [
        make_delivery(REQUEST, -1, time_at(), phone=awkward.PHONES[0])
    ] * 600
    tables["offer_messages"] += [make_delivery(OFFER, -1, time_at())] * 2
    return write_tables(tmp_path_factory.mktemp("flooded"), **tables)


@pytest.mark.parametrize("query", SALTED_JOIN_QUERIES)
def test_salting_preserves_query_results(spark, flooded_dir, monkeypatch, query):
    salted_rows = collect_rows(QUERIES[query](spark, flooded_dir))
    monkeypatch.setattr(skew, "_split", lambda *_: {})
    assert_rows_equal(QUERIES[query](spark, flooded_dir), salted_rows)


def test_aqe_skew_join_splits_unsalted_hot_key(
    spark, configure, sample_dir, monkeypatch
):
    monkeypatch.setattr(skew, "_split", lambda *_: {})
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    phone = F.when(F.col("id") % 3 == 0, "desk").otherwise(F.col("id").cast("string"))
    searches_df = materialize(
        spark.range(90_000).select(
            F.col("id").alias("search_id"), phone.alias("phone")
        ),
        "searches",
    )
    data = DataFolder(spark, sample_dir)
    status_df = searches.phone_status(
        searches_df, data["matched_history"], data["unmatched_history"]
    )
    assert len(status_df.collect()) == 90_000 and "skew=true" in get_explain_output(
        status_df
    )
