import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from airledger.errors import ValidationError
from airledger.functions.sql import asc_nulls_last
from airledger.operators.ordering import sort_rows, with_flight_ids
from airledger.operators.sampling import parquet_row_id_exprs, sample_exact
from airledger.queries import regression
from airledger.regression.population import select_complete_cases, sample_complete_cases
from airledger.sources.dataset import read_table
from airledger.sources.export import export_by_arrival_delay, read_export
from tests.support import collect_sorted_rows, get_sample_data_dir


def test_sort_distributes_tied_keys_across_partitions(spark):
    skewed_df = spark.range(0, 16_000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 7, id) AS key"
    )
    sorted_rows = (
        sort_rows(skewed_df, asc_nulls_last("key"), partitions=8)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert [row.key for row in sorted_rows] == sorted(row.key for row in sorted_rows)
    assert max(Counter(row.task for row in sorted_rows).values()) < 4_000


def test_flight_ids_are_independent_of_row_order_and_partitioning(
    spark, awkward_data, settings
):
    flights_df = read_table(spark, awkward_data, "flights")
    expected = collect_sorted_rows(with_flight_ids(flights_df))
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert collect_sorted_rows(with_flight_ids(flights_df.repartition(5))) == expected


def test_export_overwrites_previous_export_and_preserves_other_files(
    spark, awkward_data, tmp_path
):
    flights_df = read_table(spark, awkward_data, "flights")
    (tmp_path / "notes.txt").write_text("keep me")
    export_by_arrival_delay(flights_df, str(tmp_path), file_count=6)
    export_dir = export_by_arrival_delay(
        flights_df.filter("airline = 'NN'"), str(tmp_path), file_count=2
    )
    assert (
        read_export(spark, export_dir).count() == 2
        and (tmp_path / "notes.txt").exists()
    )


def test_sampling_is_approximately_uniform(spark):
    sample = sample_exact(spark.range(100_000), 10_000, ["id"], seed=3).collect()
    assert len({row.id for row in sample}) == 10_000
    assert sorted(row.draw_no for row in sample) == list(range(1, 10_001))
    assert all(
        880 < count < 1120
        for count in Counter(row.id // 10_000 for row in sample).values()
    )


def test_duplicate_rows_are_sampled_independently(spark, awkward_data):
    flights_df = read_table(spark, awkward_data, "flights")
    population_counts = Counter(collect_sorted_rows(select_complete_cases(flights_df)))
    [(duplicate_row, duplicate_count)] = population_counts.most_common(1)
    sample = collect_sorted_rows(
        sample_complete_cases(flights_df, size=400, inspected=50)
    )
    sample_counts = Counter(row[:-1] for row in sample)
    assert (len(sample), sum(row[-1] for row in sample)) == (400, 50)
    assert sample_counts <= population_counts
    assert sample_counts[duplicate_row] / 400 == pytest.approx(
        duplicate_count / population_counts.total(), abs=0.08
    )


def test_sample_depends_on_seed_and_not_on_partitioning(spark, settings):
    def collect_sample(seed):
        return collect_sorted_rows(
            sample_complete_cases(
                read_table(spark, get_sample_data_dir("sf0.1"), "flights"),
                500,
                20,
                seed,
            )
        )

    first_sample = collect_sample(1)
    settings("spark.sql.files.maxPartitionBytes", "1m")
    assert collect_sample(1) == first_sample != collect_sample(2)


def test_sample_returns_all_rows_for_small_population(spark, data_dir):
    population = collect_sorted_rows(
        select_complete_cases(read_table(spark, data_dir, "flights"))
    )
    assert collect_sorted_rows(regression.sample_exact(spark, data_dir)) == [
        (*row, True) for row in population
    ]


def test_identical_partition_files_are_sampled_independently_regardless_of_table_path(
    spark, tmp_path
):
    for month in (1, 2):
        (tmp_path / f"here/month={month}").mkdir(parents=True)
        pq.write_table(
            pa.table({"id": range(2000)}),
            tmp_path / f"here/month={month}/part-0.parquet",
        )
    shutil.copytree(tmp_path / "here", tmp_path / "there")
    dfs = (spark.read.parquet(str(tmp_path / name)) for name in ("here", "there"))
    original_sample, copy_sample = (
        collect_sorted_rows(sample_exact(df, 400, parquet_row_id_exprs(df)))
        for df in dfs
    )
    assert (
        original_sample == copy_sample
        and len(original_sample) == 400
        and len({row[0] for row in original_sample}) > 350
    )


def test_undersized_sample_raises_validation_error(spark):
    with pytest.raises(ValidationError, match="too few"):
        sample_exact(spark.range(1_000_000), 10, ["id DIV 1000000"])
