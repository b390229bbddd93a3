"""Summary statistics whose aggregation state stays small regardless of the number of flights per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.flights import CONFIRMED_FLOWN
from airledger.functions.sql import all_present, double_literal, aliased_columns
from airledger.schemas import ROUTE_COLUMNS

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_delay_quantiles(
    flights: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p50, p90 and p99 arrival delay per origin and month, as observed values within ``rank_error``."""
    probabilities = ", ".join(map(double_literal, _QUANTILES.values()))
    quantiles_expr = f"percentile_approx(arrival_delay, array({probabilities}), {round(1 / rank_error)})"
    return (
        flights.filter(
            f"{CONFIRMED_FLOWN} AND {all_present(['origin_airport', 'month', 'arrival_delay'])}"
        )
        .groupBy("origin_airport", "month")
        .agg(*aliased_columns({"n": "count(*)", "quantiles": quantiles_expr}))
        .selectExpr(
            "origin_airport",
            "month",
            "n",
            *(f"quantiles[{i}] AS {name}" for i, name in enumerate(_QUANTILES)),
        )
    )


def find_frequent_routes(flights: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return the directed routes whose fraction of all flights is at least ``min_support``.

    The counts are exact. There are so few routes that one counter per route is no larger than a
    frequent-items sketch, and counters merge in parallel whereas sketches would merge in a single task.
    """
    routes = (
        flights.filter(all_present(ROUTE_COLUMNS))
        .groupBy(*ROUTE_COLUMNS)
        .agg(*aliased_columns({"estimated_flights": "count(*)"}))
    )
    total_flights = routes.agg(F.sum("estimated_flights")).scalar()
    return routes.withColumn("all_flights", total_flights).filter(
        f"estimated_flights / all_flights >= {double_literal(min_support)}"
    )


def estimate_distinct_aircraft(flights: DataFrame, precision: int = 13) -> DataFrame:
    """Estimate the distinct aircraft count per origin and month, and per origin overall (null month).

    The HyperLogLog sketches have ``2 ** precision`` registers; 13 gives a standard error of about 1.2%.
    The overall estimate merges the monthly sketches. Tail numbers are hashed because the sketch ignores
    empty strings.
    """
    sketch_expr = f"hll_sketch_agg(xxhash64(tail_number), {precision:d})"
    return (
        flights.filter(all_present(["origin_airport", "month", "tail_number"]))
        .groupBy("origin_airport", "month")
        .agg(*aliased_columns({"total_rows": "count(*)", "sketch": sketch_expr}))
        .groupingSets(
            [["origin_airport", "month"], ["origin_airport"]], "origin_airport", "month"
        )
        .agg(
            *aliased_columns(
                {
                    "total_rows": "sum(total_rows)",
                    "aircraft": "hll_sketch_estimate(hll_union_agg(sketch))",
                }
            )
        )
    )
