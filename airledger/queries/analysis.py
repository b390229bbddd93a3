"""Ranking and trend queries."""

from pyspark.sql import DataFrame, SparkSession

from airledger.operators import analysis, kpis
from airledger.plans import silver
from airledger.queries.sql_parts import all_not_null, divide_half_up
from airledger.queries.workspace import create_scratch_lake
from airledger.sources.dataset import read_table
from airledger.sources.lake import Lake


def build_monthly_kpi_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake over the data directory, with the monthly KPI table as its only Silver table."""
    lake = create_scratch_lake(spark, data_dir)
    lake.replace(
        silver.MONTHLY,
        kpis.compute_kpis(read_table(spark, data_dir, "flights"), kpis.MONTHLY),
    )
    return lake


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest directed routes."""
    return analysis.top_routes(read_table(spark, data_dir, "flights"))


TOP_ROUTES_SQL = """
SELECT origin_airport, destination_airport, count(*) AS total_flights FROM flights GROUP BY ALL
ORDER BY 3 DESC, 1 NULLS LAST, 2 NULLS LAST LIMIT 10"""


def top_cancelling_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five airlines with the highest cancellation rate."""
    return analysis.top_cancelling_airlines(read_table(spark, data_dir, "flights"))


TOP_CANCELLING_AIRLINES_SQL = f"""
SELECT *, {divide_half_up("100 * total_cancelled", "total_flights")} AS pct_cancelled
FROM (SELECT airline, count(*) AS total_flights, sum(cancelled)::BIGINT AS total_cancelled FROM flights GROUP BY ALL)
ORDER BY pct_cancelled DESC NULLS FIRST, airline NULLS LAST LIMIT 5"""


def cancellations_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights by cancellation reason, including each reason's label."""
    return analysis.cancellations_by_reason(read_table(spark, data_dir, "flights"))


CANCELLATIONS_BY_REASON_SQL = """
SELECT cancellation_reason, reason_label, count(*) AS total
FROM flights
LEFT JOIN (VALUES ('A', 'Carrier'), ('B', 'Weather'), ('C', 'NAS'), ('D', 'Security')) meanings(code, reason_label)
    ON code = cancellation_reason
WHERE cancellation_reason IS NOT NULL GROUP BY ALL"""


def monthly_departure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average delay of late departures per month."""
    return analysis.monthly_departure_delay(read_table(spark, data_dir, "flights"))


MONTHLY_DEPARTURE_DELAY_SQL = f"""
SELECT month, {divide_half_up("sum(departure_delay)", "count(*)")} AS avg_departure_delay
FROM flights WHERE cancelled = 0 AND departure_delay > 0 GROUP BY month"""


def top_weather_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten origin airports by total minutes of weather delay."""
    return analysis.top_weather_airports(read_table(spark, data_dir, "flights"))


TOP_WEATHER_AIRPORTS_SQL = """
SELECT origin_airport, sum(weather_delay) AS total_weather_delay FROM flights GROUP BY ALL
HAVING count(weather_delay) > 0 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 10"""


def worst_arrival_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight with the longest arrival delay for each airline, including ties."""
    return analysis.worst_arrival_per_airline(read_table(spark, data_dir, "flights"))


WORST_ARRIVAL_PER_AIRLINE_SQL = """
SELECT airline, flight_number, origin_airport, destination_airport, arrival_delay FROM flights
QUALIFY arrival_delay IS NOT DISTINCT FROM max(arrival_delay) OVER (PARTITION BY airline)"""


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the monthly airline KPIs into total flights per month."""
    return analysis.monthly_totals(
        kpis.compute_kpis(read_table(spark, data_dir, "flights"), kpis.MONTHLY)
    )


MONTHLY_TOTALS_SQL = f"""
SELECT month, count(flight_number) AS total_flights FROM flights WHERE {all_not_null("month, airline")} GROUP BY month"""


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly flight counts from Silver with the month-over-month change."""
    return analysis.month_over_month(
        build_monthly_kpi_lake(spark, data_dir).read(silver.MONTHLY)
    )


_CHANGE = f"""total_flights, total_flights - previous AS diff_abs,
    {divide_half_up("100 * (total_flights - previous)", "previous")} AS pct_change"""
MONTH_OVER_MONTH_SQL = f"""
SELECT month, {_CHANGE}
FROM (SELECT month, count(flight_number) AS total_flights, lag(count(flight_number)) OVER (ORDER BY month) AS previous
      FROM flights WHERE {all_not_null("month, airline")} GROUP BY month)"""


def airport_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly departure counts per origin airport with the month-over-month change."""
    return analysis.airport_month_over_month(read_table(spark, data_dir, "flights"))


AIRPORT_MONTH_OVER_MONTH_SQL = f"""
SELECT origin_airport, year, month, {_CHANGE}
FROM (SELECT origin_airport, year, month, count(flight_number) AS total_flights,
             lag(count(flight_number)) OVER (PARTITION BY origin_airport ORDER BY year, month) AS previous
      FROM flights WHERE {all_not_null("origin_airport, year, month")} GROUP BY origin_airport, year, month)"""


def first_departures_per_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five scheduled departures per origin airport and day."""
    return analysis.first_departures_per_origin_day(
        read_table(spark, data_dir, "flights")
    )


FIRST_DEPARTURES_EVERYWHERE_SQL = f"""
SELECT year, month, day, origin_airport, (row_number() OVER timetable)::INTEGER AS place,
       flight_number, airline, destination_airport, scheduled_departure
FROM flights WHERE {all_not_null("year, month, day, origin_airport")}
WINDOW timetable AS (PARTITION BY year, month, day, origin_airport
                     ORDER BY scheduled_departure, flight_number, airline, destination_airport)
QUALIFY place <= 5"""


def first_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five scheduled departures from LAX on 1 January 2015."""
    return analysis.first_departures(read_table(spark, data_dir, "flights"))


FIRST_DEPARTURES_SQL = f"""
SELECT * EXCLUDE (year, month, day, origin_airport) FROM ({FIRST_DEPARTURES_EVERYWHERE_SQL})
WHERE (year, month, day, origin_airport) = (2015, 1, 1, 'LAX')"""


def late_aircraft_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root leg of each late-aircraft delay chain and its total propagated delay in minutes."""
    return analysis.late_aircraft_chains(read_table(spark, data_dir, "flights"))


LATE_AIRCRAFT_CHAINS_SQL = f"""
WITH legs AS (
    SELECT tail_number, year, month, day, scheduled_departure, max(arrival_delay) AS arrival,
           max(late_aircraft_delay) AS inherited
    FROM flights WHERE cancelled = 0 AND {all_not_null("tail_number, year, month, day, scheduled_departure")} GROUP BY ALL
), marked AS (
    SELECT *, inherited > 0 AND lag(arrival) OVER (PARTITION BY tail_number, year, month, day
                                                   ORDER BY scheduled_departure) > 0 AS follows
    FROM legs
)
SELECT root.tail_number, root.year, root.month, root.day, root.scheduled_departure,
       root.arrival AS root_arrival_delay, count(*) AS knock_on_legs, sum(heir.inherited) AS knock_on_minutes
FROM (FROM marked WHERE follows) heir
ASOF JOIN (FROM marked WHERE follows IS NOT TRUE) root
    ON heir.tail_number = root.tail_number AND heir.year = root.year AND heir.month = root.month
    AND heir.day = root.day AND heir.scheduled_departure > root.scheduled_departure
GROUP BY ALL"""
