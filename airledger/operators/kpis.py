"""Flight, delay and cancellation KPIs.

Every KPI is derived from additive measures: counts and sums that can be stored per batch, aggregated across
batches and grains, and retracted. Ratios are computed only in the final step.

Averages are per flown flight, not per non-null delay: a diverted flight has no arrival delay but still
counts in the denominator and is treated as not on time. Flight counts exclude null flight numbers.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame

from airledger.functions.flights import (
    CANCELLATION_REASONS,
    CANCELLED,
    DELAYED,
    FLOWN,
    ON_TIME,
    flown_minutes,
)
from airledger.functions.rounding import kpi_percent, kpi_ratio
from airledger.functions.sql import (
    all_present,
    first_matching_label,
    aliased_columns,
    text,
)
from airledger.operators.combining import join_lookup, union_all
from airledger.schemas import (
    DATE_COLUMNS,
    DELAY_CAUSES,
    FLIGHTS,
    ROUTE_COLUMNS,
    Columns,
)

INPUT_COLUMNS = (
    *DATE_COLUMNS,
    "airline",
    "flight_number",
    *ROUTE_COLUMNS,
    "departure_delay",
    "arrival_delay",
    "cancelled",
    *DELAY_CAUSES,
)

_COUNT_CONDITIONS = {
    "total_flights": "flight_number IS NOT NULL",
    "total_delayed": DELAYED,
    "total_cancelled": CANCELLED,
    "flown_flights": f"{FLOWN} AND flight_number IS NOT NULL",
    "on_time_count": ON_TIME,
}
_SUM_COLUMNS = {
    "sum_departure_delay": "departure_delay",
    "sum_arrival_delay": "arrival_delay",
    "sum_weather_delay": "weather_delay",
    "sum_all_causes": " + ".join(f"coalesce({cause}, 0D)" for cause in DELAY_CAUSES),
}

# Per-flight SQL expression for each measure; never null.
MEASURES = {
    **{
        name: f"if({condition}, 1L, 0L)"
        for name, condition in _COUNT_CONDITIONS.items()
    },
    **{name: flown_minutes(minutes) for name, minutes in _SUM_COLUMNS.items()},
}
MEASURE_COLUMNS: Columns = dict.fromkeys(_COUNT_CONDITIONS, "bigint") | dict.fromkeys(
    _SUM_COLUMNS, "double"
)


@dataclass(frozen=True)
class _Kpi:
    formula: str
    measures: tuple[str, ...]
    data_type: str


def _count_kpi(measure: str) -> _Kpi:
    return _Kpi(measure, (measure,), "bigint")


def _average_kpi(measure: str) -> _Kpi:
    return _Kpi(
        kpi_ratio(measure, "flown_flights"), (measure, "flown_flights"), "double"
    )


def _percentage_kpi(numerator: str, denominator: str) -> _Kpi:
    return _Kpi(kpi_percent(numerator, denominator), (numerator, denominator), "double")


_KPIS = {
    "total_flights": _count_kpi("total_flights"),
    "total_departures": _count_kpi("total_flights"),
    "total_delayed": _count_kpi("total_delayed"),
    "total_cancelled": _count_kpi("total_cancelled"),
    "avg_departure_delay": _average_kpi("sum_departure_delay"),
    "avg_arrival_delay": _average_kpi("sum_arrival_delay"),
    "on_time_pct": _percentage_kpi("on_time_count", "flown_flights"),
    "pct_weather_delay": _percentage_kpi("sum_weather_delay", "sum_all_causes"),
}


@dataclass(frozen=True)
class Grain:
    """A KPI table definition: its grouping keys and the KPIs it reports."""

    name: str
    keys: tuple[str, ...]
    kpis: tuple[str, ...]

    @property
    def measures(self) -> list[str]:
        """The additive measures required to compute the KPIs."""
        return [
            name
            for name in MEASURES
            if any(name in _KPIS[kpi].measures for kpi in self.kpis)
        ]

    @property
    def columns(self) -> Columns:
        """The schema of the output table."""
        return {key: FLIGHTS[key] for key in self.keys} | {
            kpi: _KPIS[kpi].data_type for kpi in self.kpis
        }


_OUTCOME_KPIS = ("total_delayed", "total_cancelled")
DAILY = Grain(
    "daily",
    DATE_COLUMNS,
    ("total_flights", *_OUTCOME_KPIS, "avg_departure_delay", "avg_arrival_delay"),
)
MONTHLY = Grain(
    "monthly",
    ("month", "airline"),
    ("total_flights", *_OUTCOME_KPIS, "avg_arrival_delay", "on_time_pct"),
)
AIRPORT = Grain(
    "airport",
    ("origin_airport",),
    ("total_departures", *_OUTCOME_KPIS, "avg_departure_delay", "pct_weather_delay"),
)
GRAINS = (DAILY, MONTHLY, AIRPORT)

# MONTHLY aggregates each calendar month across all years; this grain also groups by year.
MONTHLY_BY_YEAR = replace(MONTHLY, name="monthly_by_year", keys=("year", *MONTHLY.keys))


def _get_grouping_keys(grains: Iterable[Grain]) -> list[str]:
    return list(dict.fromkeys(key for grain in grains for key in grain.keys))


STATE_KEYS: Columns = {"grain": "string"} | {
    key: FLIGHTS[key] for key in _get_grouping_keys(GRAINS)
}


def sum_measures(measures: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each measure column."""
    return aliased_columns({measure: f"sum({measure})" for measure in measures})


def measure(flights: DataFrame, grain: Grain) -> DataFrame:
    """Aggregate the grain's additive measures by key, excluding flights with a null key."""
    agg_exprs = aliased_columns(
        {name: f"sum({MEASURES[name]})" for name in grain.measures}
    )
    return flights.filter(all_present(grain.keys)).groupBy(*grain.keys).agg(*agg_exprs)


def finalize_kpis(measures: DataFrame, grain: Grain) -> DataFrame:
    """Compute the grain's KPIs from measures aggregated to one row per key."""
    return measures.selectExpr(
        *grain.keys, *(f"{_KPIS[kpi].formula} AS {kpi}" for kpi in grain.kpis)
    )


def compute_kpis(flights: DataFrame, grain: Grain) -> DataFrame:
    """Compute the KPI table for one grain. Also supports streaming DataFrames."""
    return finalize_kpis(measure(flights, grain), grain)


def kpi_state(
    flights: DataFrame, grains: Sequence[Grain] = GRAINS, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate all measures for several grains in one scan and one shuffle, labeling rows by ``grain``.

    Keys outside a grain are null. A flight with a null key is excluded only from grains that use that key.
    """
    keys = _get_grouping_keys(grains)

    def build_grain_condition(grain: Grain) -> str:
        return " AND ".join(
            f"grouping({key}) = {int(key not in grain.keys)}" for key in keys
        )

    grain_expr = first_matching_label(
        {grain.name: build_grain_condition(grain) for grain in grains}
    )
    return (
        flights.selectExpr(
            *by, *keys, *(f"{expr} AS {name}" for name, expr in MEASURES.items())
        )
        .groupingSets([[*by, *grain.keys] for grain in grains], *by, *keys)
        .agg(*aliased_columns({"grain": grain_expr}), *sum_measures(MEASURES))
        .filter(
            " OR ".join(
                f"(grain = {text(grain.name)} AND {all_present(grain.keys)})"
                for grain in grains
            )
        )
        .selectExpr(*by, "grain", *keys, *MEASURES)
    )


def merge_states(*states: DataFrame, grains: Sequence[Grain] = GRAINS) -> DataFrame:
    """Merge batch states by summing their measures; equivalent to aggregating all their flights at once."""
    return (
        union_all(states)
        .groupBy("grain", *_get_grouping_keys(grains))
        .agg(*sum_measures(MEASURES))
    )


def compute_kpis_from_state(state: DataFrame, grain: Grain) -> DataFrame:
    """Compute the KPI table for one grain from a state with one row per grain and key."""
    return finalize_kpis(state.filter(f"grain = {text(grain.name)}"), grain)


def compute_route_kpis(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute monthly KPIs per directed route. Airport names are joined after aggregation, not per flight."""
    grain = replace(MONTHLY, name="route", keys=("year", "month", *ROUTE_COLUMNS))
    routes = compute_kpis(flights, grain)
    for column in ROUTE_COLUMNS:
        routes = join_lookup(routes, column, airports, {f"{column}_name": "airport"})
    return routes.selectExpr(
        *grain.keys, *(f"{column}_name" for column in ROUTE_COLUMNS), *grain.kpis
    )


def compute_kpi_cube(
    flights: DataFrame,
    dimensions: Sequence[str] = ("month", "airline", "origin_airport"),
) -> DataFrame:
    """Compute KPIs for every subset of the dimensions; null marks a rolled-up dimension.

    Subtotals are rolled up from the finest grain, so each flight is aggregated once.
    """
    grain = replace(MONTHLY, name="cube", keys=tuple(dimensions))
    return finalize_kpis(
        measure(flights, grain).cube(*dimensions).agg(*sum_measures(grain.measures)),
        grain,
    )


def compute_delay_cause_totals(flights: DataFrame) -> DataFrame:
    """Compute delay minutes by cause, total delay minutes and the main cause for each origin."""
    main_cause_expr = first_matching_label(
        {
            cause: f"{cause} = greatest({', '.join(DELAY_CAUSES)})"
            for cause in sorted(DELAY_CAUSES)
        }
    )
    return (
        flights.filter("origin_airport IS NOT NULL")
        .groupBy("origin_airport")
        .agg(
            *aliased_columns(
                {cause: f"sum({flown_minutes(cause)})" for cause in DELAY_CAUSES}
            )
        )
        .selectExpr("*", f"{' + '.join(DELAY_CAUSES)} AS total_minutes")
        .selectExpr(
            "*", f"if(total_minutes = 0, NULL, {main_cause_expr}) AS main_cause"
        )
    )


def build_airline_scorecard(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Summarize each airline: flight count, cancellations by reason, max arrival delay, on-time rate and rank."""
    totals = {name: f"sum({expr})" for name, expr in MEASURES.items()}
    metrics = {
        **{name: totals[name] for name in ("total_flights", "total_cancelled")},
        **{
            f"by_{label.lower()}": f"count_if(cancellation_reason = {text(code)})"
            for code, label in CANCELLATION_REASONS.items()
        },
        "worst_arrival_delay": "max(arrival_delay)",
        "on_time_pct": kpi_percent(totals["on_time_count"], totals["flown_flights"]),
    }
    airline_metrics = (
        flights.filter("airline IS NOT NULL")
        .groupBy("airline")
        .agg(*aliased_columns(metrics))
    )
    return join_lookup(
        airline_metrics, "airline", airlines, {"airline_name": "airline"}
    ).selectExpr(
        "airline",
        "airline_name",
        *metrics,
        "rank() OVER (ORDER BY on_time_pct DESC) AS on_time_rank",
    )
