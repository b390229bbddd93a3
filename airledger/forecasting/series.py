"""Build monthly time series, split them at a cutoff date, and explode forecasts into monthly rows."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import DataFrame

from airledger.functions.arrays import with_computed_columns
from airledger.functions.flights import month_start
from airledger.functions.sql import (
    all_present,
    explode_records,
    double_literal,
    aliased_columns,
    text,
)
from airledger.runtime import get_cpu_parallelism
from airledger.schemas import ROUTE_COLUMNS

SEASONAL_PERIOD = 12
NATIONAL_ID = "total_flights"


@dataclass(frozen=True)
class Horizon:
    """Forecast horizon of ``steps`` months after ``cutoff``, the last training month.

    The first ``holdout`` steps are evaluated against actuals. ``level`` is the prediction interval coverage in percent.
    """

    cutoff: datetime.date = datetime.date(2015, 9, 1)
    steps: int = 9
    holdout: int = 3
    level: int = 90

    def __post_init__(self) -> None:
        if self.cutoff.day != 1:
            raise ValueError("the cutoff must be the first day of a month")
        if not 1 <= self.holdout <= self.steps or not 0 < self.level < 100:
            raise ValueError(
                "the holdout must lie within the steps, and the level between 0 and 100"
            )

    @property
    def bounds(self) -> tuple[str, str]:
        """Column names of the prediction interval's lower and upper bounds."""
        return f"lo_{self.level}", f"hi_{self.level}"

    @property
    def z(self) -> float:
        """Half-width of the prediction interval in standard deviations."""
        return round(NormalDist().inv_cdf(0.5 + self.level / 200), 10)

    def each_step(self, expression: str) -> str:
        """Return a SQL array of ``expression`` evaluated at each step ``h`` from 1 to ``steps``."""
        return f"transform(sequence(1, {self.steps}), h -> {expression})"

    def month(self, step: str) -> str:
        """The expression of the month that lies ``step`` months after the cutoff."""
        return f"add_months(DATE '{self.cutoff}', {step})"


def _fill_missing_months(
    counts: DataFrame, keys: Sequence[str], year: int
) -> DataFrame:
    """Sum ``count`` by ``month`` into twelve (``ds``, ``y``) rows per key, filling missing months with 0."""
    monthly_sums = ", ".join(
        f"coalesce(sum(if(month = {month}, count, 0)), 0)" for month in range(1, 13)
    )
    return (
        counts.groupBy(*keys)
        .agg(*aliased_columns({"months": f"array({monthly_sums})"}))
        .selectExpr(*keys, "posexplode(months) AS (index, y)")
        .selectExpr(
            *keys, f"{month_start(f'{year:d}', 'index + 1')} AS ds", "double(y) AS y"
        )
    )


def _monthly_counts(flights: DataFrame, keys: Sequence[str], year: int) -> DataFrame:
    is_valid = f"year = {year:d} AND month BETWEEN 1 AND 12 AND {all_present(['airline', 'flight_number'])}"
    return flights.filter(is_valid).groupBy(*keys, "month").count()


def flight_series(flights: DataFrame, keys: Sequence[str], year: int) -> DataFrame:
    """Count flights per month of ``year`` for each non-null combination of ``keys``, filling missing months with 0."""
    return _fill_missing_months(
        _monthly_counts(flights.filter(all_present(keys)), keys, year), keys, year
    )


def series_by_level(flights: DataFrame, horizon: Horizon = Horizon()) -> DataFrame:
    """Build national, airline, origin and route series for the cutoff year in a single scan.

    ``split`` is ``train`` through the cutoff and ``test`` after it.
    """
    id_exprs = {
        "total": text(NATIONAL_ID),
        "airline": "airline",
        "origin": "origin_airport",
        "route": "concat(origin_airport, '>', destination_airport)",
    }
    exploded_levels = explode_records(
        {"level": text(level), "unique_id": id_expr}
        for level, id_expr in id_exprs.items()
    )
    counts = _monthly_counts(
        flights, ["airline", *ROUTE_COLUMNS], horizon.cutoff.year
    ).selectExpr("*", exploded_levels)
    series = _fill_missing_months(
        counts.filter("unique_id IS NOT NULL"),
        ["level", "unique_id"],
        horizon.cutoff.year,
    )
    return series.selectExpr(
        "*", f"if(ds <= {horizon.month('0')}, 'train', 'test') AS split"
    )


def national_series(monthly_kpis: DataFrame, year: int) -> DataFrame:
    """Aggregate the monthly KPI table into a single national series with dates in ``year``."""
    series = _fill_missing_months(
        monthly_kpis.selectExpr("month", "total_flights AS count"), [], year
    )
    return series.selectExpr(f"{text(NATIONAL_ID)} AS unique_id", "ds", "y")


def build_histories(
    series: DataFrame, horizon: Horizon = Horizon(), min_months: int = 3
) -> DataFrame:
    """Return one row per series with its ``series_key``, ``history`` through the cutoff, and holdout ``actuals``.

    ``series`` contains ``ds``, ``y``, an optional ``split``, and key columns, which are packed into the
    ``series_key`` struct. Missing months and null values are filled with 0, and histories shorter than
    ``min_months`` are dropped. Rows are deduplicated before collection, keeping the maximum ``y``, so each
    output row holds at most one value per month.
    """
    keys = [column for column in series.columns if column not in ("ds", "y", "split")]
    step = (
        f"(year(ds) - {horizon.cutoff.year}) * 12 + month(ds) - {horizon.cutoff.month}"
    )

    def zero_fill(first_step: str, last_step: str) -> str:
        return f"transform(sequence({first_step}, {last_step}), step -> coalesce(try_element_at(points, step), 0D))"

    points_by_series = (
        series.selectExpr(
            f"struct({', '.join(keys)}) AS series_key",
            f"{step} AS step",
            "double(y) AS y",
        )
        .filter(f"step <= {horizon.holdout}")
        .groupBy("series_key", "step")
        .agg(*aliased_columns({"y": "max(y)"}))
        .repartition(get_cpu_parallelism(series.sparkSession), "series_key")
        .groupBy("series_key")
        .agg(
            *aliased_columns(
                {
                    "first_step": "min(step)",
                    "points": "map_from_entries(collect_list(struct(step, y)))",
                }
            )
        )
        .filter(f"1 - first_step >= {min_months:d}")
    )
    histories = with_computed_columns(
        points_by_series,
        history=zero_fill("first_step", "0"),
        actuals=zero_fill("1", str(horizon.holdout)),
    )
    return histories.selectExpr("series_key", "history", "actuals")


def explode_forecasts(
    forecasts: DataFrame, horizon: Horizon = Horizon(), details: Sequence[str] = ()
) -> DataFrame:
    """Return one row per series and step with its month, ``details`` columns, forecast and prediction interval.

    ``details`` may include the forecaster's own columns, ``phase`` (holdout or future) and ``actual``.
    """
    lower_col, upper_col = horizon.bounds
    return (
        forecasts.selectExpr("*", f"explode(sequence(1, {horizon.steps})) AS step")
        .selectExpr("*", f"if(step <= {horizon.holdout}, 'holdout', 'future') AS phase")
        .selectExpr("*", "get(actuals, step - 1) AS actual")
        .selectExpr(
            "series_key.*",
            "step",
            f"{horizon.month('step')} AS ds",
            *details,
            "yhat[step - 1] AS yhat",
            f"yhat[step - 1] - {double_literal(horizon.z)} * sd[step - 1] AS {lower_col}",
            f"yhat[step - 1] + {double_literal(horizon.z)} * sd[step - 1] AS {upper_col}",
        )
    )
