"""Predict the probability that a flight which has just departed will arrive late.

The logistic regression uses a piecewise linear function of departure delay, plus distance and scheduled time,
which together capture schedule padding. Training flights are first binned on these three features and counted.
The number of possible bins is fixed, so the cost per iteration does not grow with the number of flights.
"""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airledger.functions.flights import ON_TIME_MINUTES
from airledger.functions.sql import double_literal, aliased_columns
from airledger.regression.ols import linear_predictor_expr
from airledger.regression.population import select_complete_cases
from airledger.runtime import checkpoint
from airledger.schemas import DATE_COLUMNS, ROUTE_COLUMNS

_LATE = f"arrival_delay > {ON_TIME_MINUTES}"
_HAS_SCHEDULE_FEATURES = "distance IS NOT NULL AND scheduled_time IS NOT NULL"
_DELAY_KNOTS = (0, ON_TIME_MINUTES, 2 * ON_TIME_MINUTES)

# Flights can be misreported, so no outcome is certain: clip the log odds at about 1 in 20,000.
_MAX_LOG_ODDS = 10


@dataclass(frozen=True)
class Grid:
    """Feature ranges for binning, in minutes and miles. Out-of-range values are clipped to the nearest bound."""

    min_delay: float = -30
    max_delay: float = 120
    max_distance: float = 6000
    max_duration: float = 720

    @property
    def cell(self) -> dict[str, str]:
        """SQL expressions that bin delay by one minute, distance by 50 miles and scheduled time by five minutes."""

        def band_expr(column: str, low: float, high: float, width: int) -> str:
            return f"rint(greatest({double_literal(low)}, least({column}, {double_literal(high)})) / {width})"

        return {
            "delay_band": band_expr(
                "departure_delay", self.min_delay, self.max_delay, 1
            ),
            "distance_band": f"if({_HAS_SCHEDULE_FEATURES}, {band_expr('distance', 0, self.max_distance, 50)}, NULL)",
            "duration_band": f"if({_HAS_SCHEDULE_FEATURES}, {band_expr('scheduled_time', 0, self.max_duration, 5)}, NULL)",
        }


@dataclass(frozen=True)
class LateArrivalModel:
    """A fitted model, stored as a SQL expression for the log odds over the grid's binned features."""

    log_odds: str
    grid: Grid

    def score(self, flights: DataFrame) -> DataFrame:
        """Add the ``p_late`` column. Requires a departure delay; distance and scheduled time may be null."""
        clipped_log_odds = (
            f"greatest(-{_MAX_LOG_ODDS}, least({self.log_odds}, {_MAX_LOG_ODDS}))"
        )
        binned_df = flights.select("*", *aliased_columns(self.grid.cell))
        return binned_df.selectExpr(
            *flights.columns, f"1 / (1 + exp(-{clipped_log_odds})) AS p_late"
        )


def train(flights: DataFrame, grid: Grid = Grid()) -> LateArrivalModel:
    """Fit the model on flights that have a departure and an arrival delay."""
    bin_counts_df = checkpoint(
        flights.groupBy(
            *aliased_columns({**grid.cell, "label": f"double({_LATE})"})
        ).count()
    )
    schedule_columns = ("distance_band", "duration_band")
    total_count, late_count, *schedule_means = bin_counts_df.selectExpr(
        "coalesce(sum(count), 0)",
        "coalesce(sum(count * label), 0)",
        *(
            f"coalesce(sum(count * {column}) / sum(nvl2({column}, count, NULL)), 0)"
            for column in schedule_columns
        ),
    ).first()
    if late_count in (0, total_count):
        return LateArrivalModel(
            double_literal(math.log((late_count + 1) / (total_count - late_count + 1))),
            grid,
        )

    features = [
        "delay_band",
        *(f"greatest(delay_band - {knot}, 0)" for knot in _DELAY_KNOTS),
        *(
            f"coalesce({column}, {double_literal(mean)})"
            for column, mean in zip(schedule_columns, schedule_means, strict=True)
        ),
    ]
    training_df = bin_counts_df.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(features)})"))
    )
    model = LogisticRegression(
        weightCol="count", regParam=0.1 / total_count, tol=1e-5
    ).fit(training_df)
    return LateArrivalModel(
        linear_predictor_expr([model.intercept, *model.coefficients], features), grid
    )


def score_later_months(
    flights: DataFrame, last_training_month: int = 9, grid: Grid = Grid()
) -> DataFrame:
    """Train on months through ``last_training_month`` and return later flights with ``late`` and ``p_late``."""
    output_columns = (
        *DATE_COLUMNS,
        "airline",
        "flight_number",
        *ROUTE_COLUMNS,
        "departure_delay",
    )
    required_columns = ("month", "departure_delay", "arrival_delay")
    extra_columns = [
        column
        for column in (*output_columns, "distance", "scheduled_time")
        if column not in required_columns
    ]
    complete_df = select_complete_cases(flights, required_columns, keep=extra_columns)
    model = train(complete_df.filter(f"month <= {last_training_month:d}"), grid)
    scored_df = model.score(complete_df.filter(f"month > {last_training_month:d}"))
    return scored_df.selectExpr(*output_columns, f"{_LATE} AS late", "p_late")
