"""KPI tables computed directly from the flights table."""

from pyspark.sql import DataFrame, SparkSession

from airledger.operators import kpis
from airledger.queries.sql_parts import (
    AIRPORT_KPIS,
    DAILY_KPIS,
    FLOWN,
    MONTHLY_KPIS,
    metrics_sql,
    all_not_null,
    kpi_table_sql,
)
from airledger.schemas import DELAY_CAUSES
from airledger.sources.dataset import read_table


def flights_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flights, delays and cancellations by day."""
    return kpis.compute_kpis(read_table(spark, data_dir, "flights"), kpis.DAILY)


FLIGHTS_DAILY_SQL = kpi_table_sql("flights", "year, month, day", DAILY_KPIS)


def flights_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flight volume and on-time performance by month and airline, across all years."""
    return kpis.compute_kpis(read_table(spark, data_dir, "flights"), kpis.MONTHLY)


FLIGHTS_MONTHLY_SQL = kpi_table_sql("flights", "month, airline", MONTHLY_KPIS)


def flights_monthly_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flight volume and on-time performance by year, month and airline."""
    return kpis.compute_kpis(
        read_table(spark, data_dir, "flights"), kpis.MONTHLY_BY_YEAR
    )


FLIGHTS_MONTHLY_BY_YEAR_SQL = kpi_table_sql(
    "flights", "year, month, airline", MONTHLY_KPIS
)


def flights_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departures and delays by origin airport, including the share of delay minutes due to weather."""
    return kpis.compute_kpis(read_table(spark, data_dir, "flights"), kpis.AIRPORT)


FLIGHTS_BY_AIRPORT_SQL = kpi_table_sql(
    "flights", "origin_airport", f"total_departures, {AIRPORT_KPIS}"
)


def route_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flight volume and on-time performance by directed route, year and month, with airport names."""
    return kpis.compute_route_kpis(
        read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airports")
    )


ROUTE_KPIS_SQL = f"""
SELECT year, month, origin_airport, destination_airport,
       o.airport AS origin_airport_name, d.airport AS destination_airport_name, {MONTHLY_KPIS}
FROM ({kpi_table_sql("flights", "year, month, origin_airport, destination_airport", MONTHLY_KPIS)})
LEFT JOIN airports o ON o.iata_code = origin_airport
LEFT JOIN airports d ON d.iata_code = destination_airport"""


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a KPI cube over month, airline and origin airport, with all subtotals for dashboards."""
    return kpis.compute_kpi_cube(read_table(spark, data_dir, "flights"))


KPI_CUBE_SQL = f"""
SELECT month, airline, origin_airport, {metrics_sql(MONTHLY_KPIS)}
FROM flights WHERE {all_not_null("month, airline, origin_airport")}
GROUP BY CUBE (month, airline, origin_airport) HAVING count(*) > 0"""


def delay_cause_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum delay minutes by origin airport and cause, and identify each airport's main cause."""
    return kpis.compute_delay_cause_totals(read_table(spark, data_dir, "flights"))


DELAY_CAUSE_TOTALS_SQL = f"""
WITH sums AS (
    SELECT origin_airport, {", ".join(f"coalesce(sum({c}) FILTER ({FLOWN}), 0) AS {c}" for c in DELAY_CAUSES)}
    FROM flights WHERE origin_airport IS NOT NULL GROUP BY origin_airport
), leaders AS (
    SELECT origin_airport, sum(minutes) AS total_minutes, first(cause ORDER BY minutes DESC, cause) AS leader
    FROM (UNPIVOT sums ON {", ".join(DELAY_CAUSES)} INTO NAME cause VALUE minutes) GROUP BY origin_airport
)
SELECT sums.*, total_minutes, if(total_minutes = 0, NULL, leader) AS main_cause
FROM sums JOIN leaders USING (origin_airport)"""


def airline_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by on-time performance, with cancellations by reason and maximum arrival delay."""
    return kpis.build_airline_scorecard(
        read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airlines")
    )


AIRLINE_SCORECARD_SQL = f"""
SELECT *, (rank() OVER (ORDER BY on_time_pct DESC))::INTEGER AS on_time_rank
FROM (
    SELECT f.airline, a.airline AS airline_name, {metrics_sql("total_flights, total_cancelled")},
           count(*) FILTER (cancellation_reason = 'A') AS by_carrier,
           count(*) FILTER (cancellation_reason = 'B') AS by_weather,
           count(*) FILTER (cancellation_reason = 'C') AS by_nas,
           count(*) FILTER (cancellation_reason = 'D') AS by_security,
           max(arrival_delay) AS worst_arrival_delay, {metrics_sql("on_time_pct")}
    FROM flights f LEFT JOIN airlines a ON a.iata_code = f.airline
    WHERE f.airline IS NOT NULL GROUP BY f.airline, a.airline)"""
