"""Route network analysis and approximate traffic summaries."""

from pyspark.sql import DataFrame, SparkSession

from airledger.operators import network, summaries
from airledger.queries.sql_parts import FLOWN
from airledger.sources.dataset import read_sources, read_table


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's centrality in the route network."""
    return network.compute_hub_rank(
        read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airports")
    )


def fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest path lengths, in legs, between airports within each airline's route network."""
    return network.compute_fewest_legs(**read_sources(spark, data_dir))


FEWEST_LEGS_SQL = f"""
WITH RECURSIVE routes AS (
    SELECT DISTINCT airline, origin_airport, destination_airport FROM flights
    WHERE {FLOWN} AND airline IN (SELECT iata_code FROM airlines)
      AND origin_airport IN (SELECT iata_code FROM airports) AND destination_airport IN (SELECT iata_code FROM airports)
), search(airline, origin_airport, legs, newest, seen) AS (
    SELECT DISTINCT airline, origin_airport, 0, [origin_airport], [origin_airport] FROM routes
    UNION ALL
    SELECT s.airline, s.origin_airport, legs + 1, list(DISTINCT destination_airport),
           seen || list(DISTINCT destination_airport)
    FROM (SELECT *, unnest(newest) AS via FROM search) s
    JOIN routes r ON r.airline = s.airline AND r.origin_airport = via
    WHERE NOT list_contains(seen, destination_airport) GROUP BY s.airline, s.origin_airport, legs, seen
)
SELECT airline, origin_airport, unnest(newest) AS destination_airport, legs FROM search WHERE legs > 0"""


def approx_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes that account for at least 0.2% of all flights."""
    return summaries.find_frequent_routes(read_table(spark, data_dir, "flights"))


HEAVY_ROUTES_SQL = """
SELECT origin_airport, destination_airport, count(*) AS estimated_flights,
       (sum(count(*)) OVER ())::BIGINT AS all_flights
FROM flights WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL
GROUP BY origin_airport, destination_airport QUALIFY 500 * estimated_flights >= all_flights"""


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of arrival delay by origin airport and month."""
    return summaries.estimate_delay_quantiles(read_table(spark, data_dir, "flights"))


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct aircraft departing each airport, per month and overall."""
    return summaries.estimate_distinct_aircraft(read_table(spark, data_dir, "flights"))
