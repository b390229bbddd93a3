"""Tests for the Bronze, Silver and Gold jobs: validation, catalog registration and reruns."""

import gzip
import json

import pytest
from airledger.errors import ConfigurationError, MissingSourceError, ValidationError
from airledger.plans import bronze, gold, layers, silver
from airledger.queries import analysis
from airledger.queries import layers as layer_queries
from airledger.queries.workspace import PREFIX_SETTING, create_scratch_lake
from airledger.sources.lake import Lake
from tests.awkward import CODE_FILES
from tests.support import (
    assert_same_rows,
    get_data_file_mtimes,
    connect_duckdb,
    make_flights_df,
    collect_sorted_rows,
    table,
    write_files,
)

HEADER = (
    "year,month,day,airline,flight_number,origin_airport,destination_airport,cancelled"
)
SOURCES = {
    "flights.csv": f"{HEADER}\n2015,1,1,AA,1,LAX,SFO,0\n2015,2,1,BB,2,SFO,XXX,1\n,,,,3,,,1\n",
    **CODE_FILES,
}


def load_bronze(lake, flights_df, airlines_df, airports_df):
    lake.replace_all(
        {
            bronze.FLIGHTS: flights_df,
            bronze.AIRLINES: airlines_df,
            bronze.AIRPORTS: airports_df,
        }
    )


def test_bronze_ingests_tab_only_lines_and_repeated_headers_as_data(
    spark, lake, tmp_path
):
    content = f"{HEADER}\n\t\n\x01\n{HEADER}\n \n2015,1,1,AA,1,LAX,SFO,0"
    source_dir = write_files(
        tmp_path / "in",
        {"flights/a.csv": content, "flights/b.csv": content, **CODE_FILES},
    )
    bronze.run_bronze(lake, source_dir)
    assert collect_sorted_rows(
        lake.read(bronze.FLIGHTS).groupBy("airline").count()
    ) == [("AA", 2), ("airline", 2), (None, 4)]


def test_bronze_fails_if_it_writes_fewer_rows_than_it_read(lake, tmp_path, monkeypatch):
    def replace_without_first_rows(target, df):
        Lake.replace(lake, target, df.filter("line_order.row > 1"))

    monkeypatch.setattr(lake, "replace", replace_without_first_rows)
    with pytest.raises(ValidationError, match="2 rows were written"):
        bronze.run_bronze(lake, write_files(tmp_path / "in", SOURCES))


@pytest.mark.parametrize(
    ("changes", "error", "message"),
    [
        ({"airports.csv": None}, MissingSourceError, "no airports file"),
        (
            {"flights.csv": f"{HEADER}\n  \n"},
            ValidationError,
            "flights has no data line",
        ),
        ({"flights/may/_late.csv": HEADER}, ValidationError, "_late.csv is hidden"),
        ({"airlines.csv": ""}, ValidationError, "airlines has no data line"),
        (
            {"flights_2.csv": "airline,origin_airport\nAA,LAX"},
            ValidationError,
            "destination_airport,flight_number",
        ),
        (
            {"flights_2.csv": f"no header here\n{HEADER}"},
            ValidationError,
            "flights_2.csv lacks",
        ),
        (
            {"airlines.csv": "iata_code,airline\nAA,Alpha\nNA,Nameless"},
            ValidationError,
            "null iata_code",
        ),
    ],
)
def test_bronze_writes_nothing_if_any_source_is_invalid(
    lake, tmp_path, changes, error, message
):
    source_files = {
        name: content
        for name, content in (SOURCES | changes).items()
        if content is not None
    }
    source_dir = write_files(tmp_path / "in", source_files)
    with pytest.raises(error, match=message):
        bronze.run_bronze(lake, source_dir)
    assert not get_data_file_mtimes(lake.root)


def test_pipeline_rerun_after_failure_produces_expected_totals(
    lake, tmp_path, monkeypatch
):
    source_dir = write_files(tmp_path / "in", SOURCES)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(silver, "publish", lambda *_: 1 / 0)
        layers.run_all_layers(lake, source_dir)
    assert lake.exists(bronze.FLIGHTS) and not lake.exists(gold.FLIGHTS)

    assert collect_sorted_rows(layers.run_all_layers(lake, source_dir)) == [
        ("bronze", "airlines", 3, 2, None),
        ("bronze", "airports", 3, 7, None),
        ("bronze", "flights", 3, 31, 2),
        ("gold", "vuelos_analitica", 3, 20, 2),
        ("silver", "flights_by_airport", 2, 6, 1),
        ("silver", "flights_daily", 2, 8, 1),
        ("silver", "flights_monthly", 2, 7, 1),
    ]
    assert lake.list_tables("silver") == [
        "flights_by_airport",
        "flights_daily",
        "flights_monthly",
    ]


def test_silver_daily_retains_month_partitions_missing_from_bronze(spark, lake):
    lake.replace(bronze.FLIGHTS, make_flights_df(spark, {"month": 1}, {"month": 2}))
    silver.run_silver(lake)
    lake.replace(
        bronze.FLIGHTS,
        make_flights_df(spark, {"month": 2}, {"month": 2}, {"month": 3}).coalesce(1),
    )
    report = silver.run_silver(lake)
    daily_df = spark.table(lake.identifier(silver.DAILY))
    assert collect_sorted_rows(daily_df.select("month", "total_flights")) == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]
    assert collect_sorted_rows(lake.read(silver.MONTHLY).select("month")) == [
        (2,),
        (3,),
    ]
    assert (
        report.rows_read,
        report.files_read,
        [size.rows for size in report.tables],
    ) == (3, 1, [3, 2, 1])


def test_silver_by_year_aggregates_years_separately(spark, lake):
    lake.replace(bronze.FLIGHTS, make_flights_df(spark, {"year": 2015}, {"year": 2016}))
    assert [size.rows for size in silver.run_silver(lake, by_year=True).tables] == [
        2,
        2,
        1,
    ]


def test_silver_rejects_missing_or_invalid_bronze(spark, lake):
    with pytest.raises(MissingSourceError):
        silver.run_silver(lake)
    lake.create(bronze.FLIGHTS)
    with pytest.raises(MissingSourceError, match="no files"):
        silver.run_silver(lake)
    make_flights_df(spark, {}).drop("weather_delay").write.mode("overwrite").parquet(
        lake.path(bronze.FLIGHTS)
    )
    with pytest.raises(ValidationError, match="weather_delay"):
        silver.run_silver(lake)
    lake.replace(bronze.FLIGHTS, make_flights_df(spark))
    with pytest.raises(ValidationError, match="no rows"):
        silver.run_silver(lake)
    lake.replace(bronze.FLIGHTS, make_flights_df(spark, {"airline": None}))
    with pytest.raises(ValidationError, match="flights_monthly"):
        silver.run_silver(lake)
    assert not lake.exists(silver.DAILY)


def test_gold_overwrites_previous_output(spark, lake, airlines, airports):
    load_bronze(
        lake,
        make_flights_df(spark, {}, {"airline": "07", "destination_airport": None}),
        airlines,
        airports,
    )
    gold.run_gold(lake)
    lake.append(gold.FLIGHTS, lake.read(gold.FLIGHTS))
    report = gold.run_gold(Lake(spark, lake.root, prefix=f"{lake.prefix}_new_session"))
    assert report.size.rows == lake.read(gold.FLIGHTS).count() == 2
    assert report.filled_names == {
        "airline_name": 1,
        "origin_airport_name": 2,
        "destination_airport_name": 1,
    }


def test_gold_rejects_missing_tables_duplicate_keys_and_unmatched_lookups(
    spark, lake, airlines, airports
):
    lake.replace(bronze.FLIGHTS, make_flights_df(spark, {}))
    with pytest.raises(MissingSourceError, match="airlines.*airports"):
        gold.run_gold(lake)
    load_bronze(lake, make_flights_df(spark, {}), airlines.union(airlines), airports)
    with pytest.raises(ValidationError, match="2 times"):
        gold.run_gold(lake)
    load_bronze(lake, make_flights_df(spark, {"airline": "aa"}), airlines, airports)
    with pytest.raises(ValidationError, match="no airline_name"):
        gold.run_gold(lake)


def test_sql_reports_missing_table_and_restores_current_database(spark, lake, airlines):
    lake.replace(bronze.AIRLINES, airlines)
    assert lake.sql("SELECT * FROM airlines", lake.namespace("bronze")).count() == 4
    with pytest.raises(MissingSourceError, match="nowhere"):
        lake.sql("SELECT * FROM nowhere", lake.namespace("bronze"))
    with pytest.raises(MissingSourceError, match="no namespace"):
        lake.sql("SELECT 1", lake.namespace("platinum"))
    assert spark.catalog.currentDatabase() == "default"


def test_managed_table_with_same_name_is_not_dropped(spark, lake, airlines, tmp_path):
    spark.sql(
        f"CREATE NAMESPACE {lake.namespace('bronze')} LOCATION '{tmp_path / 'elsewhere'}'"
    )
    spark.range(3).write.saveAsTable(lake.identifier(bronze.AIRLINES))
    with pytest.raises(ConfigurationError, match="not an external table"):
        lake.replace(bronze.AIRLINES, airlines)
    assert spark.table(lake.identifier(bronze.AIRLINES)).count() == 3


def test_queries_preserve_catalog_entries_of_persistent_lake(
    spark, lake, awkward_data, settings
):
    lake.replace(bronze.FLIGHTS, make_flights_df(spark, {}))
    silver.run_silver(lake)
    settings(PREFIX_SETTING, lake.prefix)
    for query in (analysis.month_over_month, layer_queries.run_silver):
        assert query(spark, awkward_data).count() > 1
    with pytest.raises(ConfigurationError, match="belongs to"):
        Lake(spark, f"{lake.root}-other", lake.prefix, scratch=True).create(
            silver.MONTHLY
        )
    assert spark.table(lake.identifier(silver.MONTHLY)).count() == 1


def test_mounted_input_is_read_only(spark, awkward_data, airlines):
    with pytest.raises(ConfigurationError, match="read-only"):
        create_scratch_lake(spark, awkward_data).replace(bronze.AIRLINES, airlines)


def test_report_saves_every_analysis(spark, awkward_data):
    rows_by_analysis = {}
    for name, record in layer_queries.run_analysis_report(
        spark, awkward_data
    ).collect():
        rows_by_analysis.setdefault(name, []).append(tuple(json.loads(record).values()))
    assert sorted(rows_by_analysis.pop("row_counts")) == [
        ("airlines", 4, 2),
        ("airports", 6, 7),
        ("flights", 1355, 31),
    ]
    assert len(rows_by_analysis) == 8
    for name, rows in rows_by_analysis.items():
        assert_same_rows(
            rows,
            connect_duckdb(awkward_data)
            .sql(getattr(analysis, f"{name.upper()}_SQL"))
            .fetchall(),
        )
