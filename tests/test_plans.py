"""Regression tests for the physical plan properties that let the queries scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from airledger import runtime
from airledger.errors import ConfigurationError
from airledger.operators import kpis
from airledger.operators.combining import (
    BROADCAST_LIMIT_SETTING,
    KeySet,
    broadcast_if_small,
    join_lookup,
)
from airledger.operators.corrections import to_merge_target, get_upserts, apply_upserts
from airledger.plans import silver
from airledger.queries import analysis, forecasts, layers, raw_files, regression
from airledger.queries import kpis as kpi_queries
from airledger.sources.dataset import read_table
from airledger.sources.jdbc import Database
from tests.support import make_flights_df, get_physical_plan, collect_sorted_rows


@pytest.fixture
def plan_of(spark, awkward_data, settings):
    settings("spark.sql.maxMetadataStringLength", "2000")
    settings("spark.sql.debug.maxToStringFields", "200")
    return lambda query: get_physical_plan(query(spark, awkward_data))


def get_scanned_columns(plan):
    return set(re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*?)>", plan)[1]))


def test_kpi_state_uses_one_column_pruned_scan_and_one_shuffle(plan_of):
    plan = plan_of(
        lambda spark, data_dir: kpis.kpi_state(read_table(spark, data_dir, "flights"))
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert get_scanned_columns(plan) <= set(kpis.INPUT_COLUMNS)


def test_enrichment_does_not_shuffle_flights(plan_of):
    plan = plan_of(layers.gold_flights)
    assert plan.count("BroadcastHashJoin") == 3 and "hashpartitioning" not in plan


def test_top_routes_read_two_columns_and_avoid_global_sort(plan_of):
    plan = plan_of(analysis.top_routes)
    assert get_scanned_columns(plan) == {"origin_airport", "destination_airport"}
    assert "TakeOrderedAndProject" in plan and "partial_count" in plan


def test_first_departures_push_down_filters_and_limit_before_shuffle(plan_of):
    plan = plan_of(analysis.first_departures)
    assert "EqualTo(origin_airport,LAX)" in plan and "EqualTo(month,1)" in plan
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_kpi_cube_preaggregates_before_expand(plan_of):
    assert re.search(
        r"Expand.*HashAggregate.*FileScan", plan_of(kpi_queries.kpi_cube), re.DOTALL
    )


@pytest.mark.parametrize(
    "query",
    [regression.coerce_regression_input, raw_files.conform_schema, raw_files.head_rows],
)
def test_csv_lines_are_parsed_once_without_python_udfs(plan_of, query):
    plan = plan_of(query)
    assert plan.count("from_csv") == 1 and "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [
        forecasts.forecast_auto_ets,
        forecasts.forecast_auto_theta,
        forecasts.forecast_backtest,
    ],
)
def test_forecasts_use_single_arrow_udf_pass(plan_of, query):
    plan = plan_of(query)
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan


def test_durbin_watson_shuffles_flights_once(plan_of):
    plan = plan_of(regression.ols_durbin_watson)
    assert re.findall(r"Exchange (\w+)|MapInArrow", plan) == [
        "SinglePartition",
        "",
        "rangepartitioning",
    ]


def test_upsert_scans_and_joins_wide_rows_once(plan_of, nothing_is_small):
    def build_upsert_query(spark, data_dir):
        target_df = to_merge_target(read_table(spark, data_dir, "flights"))
        return apply_upserts(
            target_df,
            get_upserts(target_df, read_table(spark, data_dir, "flight_batches")),
        )

    plan = plan_of(build_upsert_query)
    assert (plan.count("FileScan"), plan.count("Join")) == (1, 1)


def test_hot_key_is_salted_when_lookup_cannot_be_broadcast(
    spark, settings, nothing_is_small, airports
):
    settings("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(0, 8000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 'LAX', NULL) AS code"
    )
    partition_counts_df = (
        join_lookup(skewed_df, "code", airports, {"name": "airport"})
        .groupBy(spark_partition_id())
        .agg(F.count("name"))
    )
    matches_per_partition = [row[1] for row in partition_counts_df.collect()]
    assert sum(matches_per_partition) == 4000 and max(matches_per_partition) <= 2000


def test_join_side_is_broadcast_only_within_size_limit(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings(BROADCAST_LIMIT_SETTING, "10000")

    def is_broadcast(right_df):
        return "BroadcastHashJoin" in get_physical_plan(
            spark.range(100).join(broadcast_if_small(right_df), "id")
        )

    assert is_broadcast(spark.range(10))
    assert not is_broadcast(spark.range(1000))
    assert not is_broadcast(
        spark.range(10).selectExpr("id", "repeat('x', 2000) AS note")
    )


def test_hot_key_is_salted_when_key_set_cannot_be_broadcast(
    spark, settings, nothing_is_small
):
    settings("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(0, 40_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id) AS id"
    )
    keys = KeySet(spark.range(20_000))
    rows_per_partition = [
        row["count"]
        for row in keys.keep(skewed_df).groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_partition) == 30_000 and max(rows_per_partition) < 12_000
    assert keys.remove(skewed_df).count() == 10_000


@pytest.mark.parametrize("count", [10, 5_000_000])
def test_anti_join_avoids_sort_and_limits_keys_per_partition(
    spark, nothing_is_small, count
):
    plan = get_physical_plan(KeySet(spark.range(count)).remove(spark.range(100)))
    partition_counts = [
        int(number)
        for number in re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan)
    ]
    assert (
        "Sort" not in plan
        and len(partition_counts) == 2
        and count / min(partition_counts) <= 500_000
    )


def test_anti_join_distributes_hot_key_across_partitions(spark, nothing_is_small):
    skewed_df = spark.range(0, 40_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, -1, id) AS id"
    )
    unmatched_df = KeySet(spark.range(20_000)).remove(skewed_df)
    rows_per_partition = [
        row["count"]
        for row in unmatched_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_partition) == 30_000 and max(rows_per_partition) < 12_000


def test_anti_join_preserves_duplicate_rows_and_null_keys(spark, nothing_is_small):
    df = make_flights_df(
        spark, *({"airline": airline} for airline in ("AA", "AA ", "", None) * 2)
    ).select("airline")
    keys = KeySet(df.filter("airline = 'AA' OR airline IS NULL").distinct())
    assert collect_sorted_rows(keys.remove(df)) == [
        ("",),
        ("",),
        ("AA ",),
        ("AA ",),
        (None,),
        (None,),
    ]
    assert collect_sorted_rows(keys.remove(df.limit(0))) == []
    assert collect_sorted_rows(KeySet(df.limit(0)).remove(df)) == collect_sorted_rows(
        df
    )


def test_updates_prune_unaffected_partitions(spark, lake):
    lake.replace(
        silver.DAILY,
        kpis.compute_kpis(
            make_flights_df(spark, {"month": 1}, {"month": 2}), kpis.DAILY
        ),
    )
    affected_df = lake.read_partitions(
        silver.DAILY,
        silver.DAILY.partitions_of(make_flights_df(spark, {"month": 2}, {"month": 3})),
    )
    assert affected_df.count() == 1 and all(
        "/month=2/" in file for file in affected_df.inputFiles()
    )


class StubClusterSession:
    """Minimal SparkSession stub for a cluster with an empty configuration."""

    master = "yarn"
    conf = {}
    sparkContext = property(lambda self: self)

    def getCheckpointDir(self):
        return None


def test_cluster_session_does_not_fall_back_to_local_defaults():
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(StubClusterSession())
    with pytest.raises(ConfigurationError, match="jdbc.url"):
        Database.from_session(StubClusterSession())
