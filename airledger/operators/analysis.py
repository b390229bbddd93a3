"""Questions about routes, cancellations, delays and trends.

Unlike the KPI tables, these reports count rows, keep a null code as a group of its own, and round exactly.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, desc_nulls_first, expr, lag

from airledger.functions.flights import CONFIRMED_FLOWN, DELAYED, reason_label
from airledger.functions.rounding import exact_percent, exact_ratio
from airledger.functions.sql import all_present, asc_nulls_last, aliased_columns
from airledger.operators.kpis import Grain, compute_kpis
from airledger.operators.ordering import (
    top_n_per_group,
    filter_max_per_group,
    sort_rows,
    top_k,
)
from airledger.runtime import compact_partitions, get_cpu_parallelism
from airledger.schemas import DATE_COLUMNS, ROUTE_COLUMNS

ARRIVAL_COLUMNS = ("airline", "flight_number", *ROUTE_COLUMNS, "arrival_delay")
_DEPARTURE_COLUMNS = (
    "flight_number",
    "airline",
    "destination_airport",
    "scheduled_departure",
)
_FLIGHTS_PER_TASK = 250_000
_MAX_TRACKED_KEYS = 1000


def top_routes(flights: DataFrame, count: int = 10) -> DataFrame:
    """The busiest directed routes, cancelled flights included."""
    routes = flights.groupBy(*ROUTE_COLUMNS).agg(
        *aliased_columns({"total_flights": "count(*)"})
    )
    return top_k(routes, "total_flights", count, ties=ROUTE_COLUMNS)


def top_cancelling_airlines(flights: DataFrame, count: int = 5) -> DataFrame:
    """The airlines with the highest rounded share of cancelled flights."""
    airlines = (
        flights.groupBy("airline")
        .agg(
            *aliased_columns(
                {"total_flights": "count(*)", "total_cancelled": "sum(cancelled)"}
            )
        )
        .selectExpr(
            "*", f"{exact_percent('total_cancelled', 'total_flights')} AS pct_cancelled"
        )
    )
    return top_k(airlines, "pct_cancelled", count, ties=["airline"])


def cancellations_by_reason(flights: DataFrame) -> DataFrame:
    """Flights per stated cancellation reason, most frequent first, whatever the cancelled flag says."""
    return (
        flights.filter("cancellation_reason IS NOT NULL")
        .groupBy("cancellation_reason")
        .agg(
            *aliased_columns(
                {
                    "reason_label": reason_label("cancellation_reason"),
                    "total": "count(*)",
                }
            )
        )
        .orderBy(desc("total"), "cancellation_reason")
    )


def monthly_departure_delay(flights: DataFrame) -> DataFrame:
    """How late the late departures were on average, month by month."""
    return (
        flights.filter(f"{CONFIRMED_FLOWN} AND {DELAYED}")
        .groupBy("month")
        .agg(
            *aliased_columns(
                {"avg_departure_delay": exact_ratio("sum(departure_delay)", "count(*)")}
            )
        )
        .orderBy(*asc_nulls_last("month"))
    )


def top_weather_airports(flights: DataFrame, count: int = 10) -> DataFrame:
    """The origins that lost the most minutes to weather."""
    origins = (
        flights.filter("weather_delay IS NOT NULL")
        .groupBy("origin_airport")
        .agg(*aliased_columns({"total_weather_delay": "sum(weather_delay)"}))
    )
    return top_k(origins, "total_weather_delay", count, ties=["origin_airport"])


def worst_arrival_per_airline(flights: DataFrame) -> DataFrame:
    """Each airline's longest arrival delay, with every flight that had it; unknown delays first, then the longest."""
    worst = filter_max_per_group(
        flights.selectExpr(*ARRIVAL_COLUMNS), "airline", "arrival_delay"
    )
    # The sort samples its input first; behind a shuffle of these few rows, that does not read the flights again.
    return sort_rows(compact_partitions(worst), [desc_nulls_first("arrival_delay")])


def monthly_totals(monthly_kpis: DataFrame) -> DataFrame:
    """Roll the monthly KPIs of all airlines up to flights per month."""
    return monthly_kpis.groupBy("month").agg(
        *aliased_columns({"total_flights": "sum(total_flights)"})
    )


def _with_period_change(
    totals: DataFrame, series: Sequence[str], period: Sequence[str]
) -> DataFrame:
    previous = lag("total_flights").over(Window.partitionBy(*series).orderBy(*period))
    return totals.withColumn("previous", previous).selectExpr(
        *totals.columns,
        "total_flights - previous AS diff_abs",
        f"{exact_percent('total_flights - previous', 'previous')} AS pct_change",
    )


def month_over_month(monthly_kpis: DataFrame) -> DataFrame:
    """Flights per month and the change from the previous month that has any."""
    return _with_period_change(
        monthly_totals(monthly_kpis), series=[], period=["month"]
    ).orderBy("month")


def airport_month_over_month(flights: DataFrame) -> DataFrame:
    """Departures per origin and month, and the change from the origin's previous month that has any."""
    totals = compute_kpis(
        flights,
        Grain("airport_month", ("origin_airport", "year", "month"), ("total_flights",)),
    )
    return _with_period_change(
        totals, series=["origin_airport"], period=["year", "month"]
    )


def first_departures_per_origin_day(flights: DataFrame, count: int = 5) -> DataFrame:
    """The first scheduled departures of every origin on every day, cancelled ones included."""
    keys = (*DATE_COLUMNS, "origin_airport")
    order = asc_nulls_last(
        "scheduled_departure", "flight_number", "airline", "destination_airport"
    )
    ranked = top_n_per_group(flights.filter(all_present(keys)), keys, order, count)
    return ranked.selectExpr(*keys, "place", *_DEPARTURE_COLUMNS)


def first_departures(
    flights: DataFrame,
    date: datetime.date = datetime.date(2015, 1, 1),
    origin: str = "LAX",
    count: int = 5,
) -> DataFrame:
    """The first scheduled departures of one origin on one day."""
    that_day = flights.filter(
        f"year = {date.year} AND month = {date.month} AND day = {date.day}"
    )
    from_origin = that_day.filter(col("origin_airport") == origin)
    return first_departures_per_origin_day(from_origin, count).selectExpr(
        "place", *_DEPARTURE_COLUMNS
    )


def _estimate_tasks_and_hot_keys(
    flights: DataFrame, key: str, shuffled: str
) -> tuple[int, list[int]]:
    """How many tasks the flights need, and the keys whose ``shuffled`` rows would fill over a quarter of one.

    Both come from one narrow pass, in which a sketch of fixed size counts the keys.
    """
    commonest = f"approx_top_k({key}, {_MAX_TRACKED_KEYS}, {_MAX_TRACKED_KEYS}) FILTER (WHERE {shuffled})"
    total, counted = flights.selectExpr("count(*)", commonest).first()
    tasks = max(get_cpu_parallelism(flights.sparkSession), total // _FLIGHTS_PER_TASK)
    return tasks, [value for value, rows in counted if rows > total / tasks / 4]


def late_aircraft_chains(flights: DataFrame) -> DataFrame:
    """Trace knock-on delay to the leg that started it: one row per root leg that delayed later ones.

    A leg inherits delay if it blames a late aircraft and the aircraft's previous leg that day did arrive
    late. Repeated reports are folded into one leg first, so a window holds at most one row per minute of
    the day even if a placeholder tail number is on a third of all rows.

    The flights are shuffled once, by rotation: one aircraft's day. There are nearly as many legs as flights, so
    they are counted to give each task a fixed share, however the session's shuffle partitions are set.
    """
    rotation = ("tail_number", *DATE_COLUMNS)
    leg = (*rotation, "scheduled_departure")
    is_leg = f"{CONFIRMED_FLOWN} AND {all_present(leg)}"
    rotation_hash = f"hash({', '.join(rotation)})"
    in_order = f"OVER (PARTITION BY rotation_hash, {', '.join(rotation)} ORDER BY scheduled_departure)"
    delays = {
        delay: f"max({delay})" for delay in ("arrival_delay", "late_aircraft_delay")
    }
    chain = {
        "scheduled_departure": "min(scheduled_departure)",
        "root_arrival_delay": "max(if(inherits, NULL, arrival_delay))",
        "knock_on_legs": "count_if(inherits)",
        "knock_on_minutes": "sum(if(inherits, late_aircraft_delay, NULL))",
    }
    # Only positive delays count, and the others compress better in the shuffle if they are all 0.
    reports = flights.filter(is_leg).select(
        *leg, *aliased_columns({delay: f"greatest({delay}, 0)" for delay in delays})
    )
    tasks, crowded = _estimate_tasks_and_hot_keys(flights, rotation_hash, is_leg)
    if crowded:
        # These few rotations are folded before the shuffle too, so that none of them fills a task.
        is_crowded = expr(rotation_hash).isin(crowded)
        reports = reports.filter(~is_crowded).unionByName(
            reports.filter(is_crowded).groupBy(*leg).agg(*aliased_columns(delays))
        )
    return (
        reports.repartition(tasks, expr(rotation_hash))
        # With the hash among their keys, groups and windows need no further shuffle, even if a column is a literal.
        .selectExpr("*", f"{rotation_hash} AS rotation_hash")
        .groupBy("rotation_hash", *leg)
        .agg(*aliased_columns(delays))
        .selectExpr(
            "*",
            f"coalesce(late_aircraft_delay > 0 AND lag(arrival_delay) {in_order} > 0, false) AS inherits",
        )
        .selectExpr("*", f"count_if(NOT inherits) {in_order} AS chain_no")
        .filter("inherits OR arrival_delay > 0")
        .groupBy("rotation_hash", *rotation, "chain_no")
        .agg(*aliased_columns(chain))
        .filter("knock_on_legs > 0")
        .drop("rotation_hash", "chain_no")
    )
