"""Build the Silver and Gold layers from a data directory and query the results."""

from pyspark.sql import DataFrame, SparkSession

from airledger.functions.sql import text
from airledger.operators.analysis import worst_arrival_per_airline
from airledger.operators.combining import union_all
from airledger.operators.enrichment import enrich_flights
from airledger.operators.kpis import compute_kpis
from airledger.plans import (
    analysis_report,
    bronze,
    catalog,
    delay_regression,
    gold,
    incremental_layers,
    layers,
    silver,
)
from airledger.queries.analysis import build_monthly_kpi_lake
from airledger.queries.regression import ols_inference
from airledger.queries.sql_parts import (
    FLIGHT_COLUMNS,
    KEY_COLUMNS,
    LATEST_REPORTS,
    enriched_flights_sql,
    all_not_null,
    union_kpi_tables_sql,
)
from airledger.queries.workspace import create_scratch_lake
from airledger.runtime import run_concurrently
from airledger.sources.dataset import read_sources, read_table
from airledger.sources.lake import Lake

_SILVER_UNION_COLUMNS = (
    "table_name",
    "year",
    "month",
    "day",
    "airline",
    "origin_airport",
    "total_flights",
    "total_delayed",
    "total_cancelled",
    "avg_departure_delay",
    "avg_arrival_delay",
    "on_time_pct",
    "pct_weather_delay",
)

DELAYS_BY_STATE = f"""
SELECT origin_state, month, count(*) AS total_flights, count_if(cancelled = 1) AS total_cancelled,
       avg(arrival_delay) FILTER (WHERE cancelled = 0) AS avg_arrival_delay,
       coalesce(sum(weather_delay), 0) AS weather_minutes
FROM {gold.FLIGHTS.name}
GROUP BY origin_state, month"""


def union_silver_tables(lake: Lake) -> DataFrame:
    """Union the three Silver KPI tables, tagging each row with its source ``table_name``."""
    kpi_dfs = (
        lake.read(table)
        .withColumnRenamed("total_departures", "total_flights")
        .selectExpr(f"{text(table.name)} AS table_name", "*")
        for table in silver.TABLES.values()
    )
    return union_all(kpi_dfs).selectExpr(*_SILVER_UNION_COLUMNS)


def run_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and write the three KPI tables, and return their union."""
    lake = create_scratch_lake(spark, data_dir, usual_names=True)
    silver.run_silver(lake)
    return union_silver_tables(lake)


SILVER_TABLES_SQL = union_kpi_tables_sql("flights")


def run_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write, validate and return the enriched flights table."""
    lake = create_scratch_lake(spark, data_dir, usual_names=True)
    gold.run_gold(lake)
    return lake.read(gold.FLIGHTS)


def gold_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich flights with airline and airport names without writing the result."""
    return enrich_flights(**read_sources(spark, data_dir))


GOLD_FLIGHTS_SQL = enriched_flights_sql("flights")


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver and Gold, and reconcile their monthly flight counts against Bronze."""
    lake = create_scratch_lake(spark, data_dir)
    run_concurrently(
        spark, lambda build: build(lake), (silver.run_silver, gold.run_gold)
    )
    return layers.reconcile(lake)


LAYER_TOTALS_SQL = f"""
SELECT month, count(*) AS bronze_rows, count(*) AS gold_rows,
       count(*) FILTER ({all_not_null("year, month, day, flight_number")}) AS daily_flights,
       count(*) FILTER ({all_not_null("month, airline, flight_number")}) AS monthly_flights,
       bronze_rows - daily_flights AS daily_gap, bronze_rows - monthly_flights AS monthly_gap
FROM flights GROUP BY month"""


def catalog_sql(
    spark: SparkSession, data_dir: str, query: str = DELAYS_BY_STATE
) -> DataFrame:
    """Build Gold and run a SQL query in its namespace (by default, delays by origin state and month)."""
    lake = create_scratch_lake(spark, data_dir)
    gold.build_gold(lake)
    return lake.sql(query, lake.namespace(gold.LAYER))


DELAYS_BY_STATE_SQL = """
SELECT state AS origin_state, month, count(*) AS total_flights, count(*) FILTER (cancelled = 1) AS total_cancelled,
       avg(if(cancelled = 0, arrival_delay, NULL)) AS avg_arrival_delay,
       sum(coalesce(weather_delay, 0)) AS weather_minutes
FROM flights LEFT JOIN airports ON iata_code = origin_airport GROUP BY ALL"""


def run_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the row counts and the eight standard analyses, and return every saved row as JSON."""
    results = analysis_report.run_analysis_report(
        build_monthly_kpi_lake(spark, data_dir)
    )
    return union_all(
        df.selectExpr(
            f"{text(name)} AS analysis",
            "to_json(struct(*), map('ignoreNullFields', 'false')) AS record",
        )
        for name, df in results.items()
    )


def run_incremental_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the layers from flights, apply the batches incrementally, and return each table's monthly totals."""
    lake = create_scratch_lake(spark)
    sources = read_sources(spark, data_dir)
    incremental_layers.load_flights(lake, sources.pop("flights"))
    lake.replace_all({bronze.TABLES[name]: df for name, df in sources.items()})
    incremental_layers.refresh_stale_months(lake)
    incremental_layers.update_layers(
        lake, read_table(spark, data_dir, "flight_batches")
    )
    return incremental_layers.monthly_totals(lake)


_OUTCOME_COUNTS = "count(*) FILTER (departure_delay > 0) AS total_delayed, count(*) FILTER (cancelled = 1) AS total_cancelled"
CORRECTED_LAYER_TOTALS_SQL = f"""
WITH newest AS (SELECT {FLIGHT_COLUMNS} FROM {LATEST_REPORTS}),
     merged AS (FROM flights ANTI JOIN newest USING ({KEY_COLUMNS}) UNION ALL FROM newest)
SELECT 'flights' AS table_name, month, count(*) AS row_count, {_OUTCOME_COUNTS} FROM merged GROUP BY month
UNION ALL SELECT 'vuelos_analitica', month, count(*), {_OUTCOME_COUNTS} FROM merged GROUP BY month
UNION ALL SELECT 'flights_daily', month, count(DISTINCT (year, day)), {_OUTCOME_COUNTS}
          FROM merged WHERE {all_not_null("year, month, day")} GROUP BY month
UNION ALL SELECT 'flights_monthly', month, count(DISTINCT airline), {_OUTCOME_COUNTS}
          FROM merged WHERE {all_not_null("month, airline")} GROUP BY month
UNION ALL SELECT 'flights_by_airport', NULL, count(DISTINCT origin_airport), {_OUTCOME_COUNTS}
          FROM merged WHERE origin_airport IS NOT NULL"""


def reopen_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a lake with a report and a model, reopen it from its root path, and list its tables with their sizes."""
    lake = create_scratch_lake(spark)
    sources = read_sources(spark, data_dir)
    flights = sources["flights"]
    lake.replace_all(
        {
            **{bronze.TABLES[name]: df for name, df in sources.items()},
            **{
                table: compute_kpis(flights, grain)
                for grain, table in silver.TABLES.items()
            },
            gold.FLIGHTS: enrich_flights(**sources),
        }
    )
    lake.save_results(
        analysis_report.LAYER,
        {"worst_arrival_per_airline": worst_arrival_per_airline(flights)},
    )
    lake.save_results(
        delay_regression.LAYER, {"ols_inference": ols_inference(spark, data_dir)}
    )
    reopened_lake = catalog.reopen_lake(
        spark, lake.root, f"{lake.prefix}_reopened", scratch=True
    )
    return catalog.list_catalog(reopened_lake).drop("namespace")
