"""Automatic ARIMA by stepwise search (Hyndman and Khandakar 2008).

Statistical tests determine the differencing orders. The search then runs for all series together: in each
iteration Spark pairs every active series with the untried neighbors of its best orders, fits them by conditional
least squares, and keeps the lowest AICc. A series converges when no neighbor improves its AICc.
"""

from collections.abc import Iterable, Sequence
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from airledger.forecasting.differencing import invert_differences, with_differencing
from airledger.forecasting.kernels import Fields, Panel, least_squares, run_kernel
from airledger.forecasting.selection import aicc, select_best_candidates
from airledger.forecasting.series import SEASONAL_PERIOD, Horizon
from airledger.functions.arrays import with_computed_columns, total
from airledger.functions.sql import struct
from airledger.operators.combining import union_all
from airledger.runtime import checkpoint, get_cpu_parallelism

_MAX_ORDER, _MAX_SEASONAL_ORDER = 5, 2

# Orders are arrays of: AR order, MA order, seasonal AR order, seasonal MA order, and 1 for a mean or drift.
_INITIAL_ORDERS = [
    (0, 0, 0, 0, 0),
    (0, 0, 0, 0, 1),
    (1, 0, 1, 0, 1),
    (0, 1, 0, 1, 1),
    (2, 2, 1, 1, 1),
]
_PAIR_MOVES = [move for move in product((-1, 0, 1), repeat=2) if any(move)]
_MOVES = [
    *((*move, 0, 0, 0) for move in _PAIR_MOVES),
    *((0, 0, *move, 0) for move in _PAIR_MOVES),
    *((0, 0, 0, 0, move) for move in (-1, 1)),
]

# ``changes`` is the forecast of the stationary series; ``response`` is its impulse response to a one-sigma shock.
_FIT_SCHEMA = "mse double, changes array<double>, response array<double>"

# The coefficients for lags of 1, 2, ... periods, and the period length in months.
LagFilter = tuple[np.ndarray, int]


def _pacf_to_coefficients(pacf: np.ndarray) -> np.ndarray:
    """Convert partial autocorrelations in (-1, 1) to stable lag coefficients (Durbin-Levinson)."""
    coefficients = pacf.copy()
    for order in range(1, len(coefficients)):
        coefficients[:order] -= coefficients[order] * coefficients[order - 1 :: -1]
    return coefficients


def _apply_lag_filters(
    values: np.ndarray, forward: Iterable[LagFilter], inverse: Iterable[LagFilter]
) -> np.ndarray:
    """Apply the ``forward`` filters, then invert those in ``inverse``. A filter subtracts weighted lagged values."""
    values = values.copy()
    for coefficients, period in forward:
        unfiltered = values.copy()
        for lag, coefficient in zip(range(period, len(values), period), coefficients):
            values[lag:] -= coefficient * unfiltered[:-lag]
    for coefficients, period in inverse:
        for t in range(period, len(values)):
            for lag, coefficient in zip(range(period, t + 1, period), coefficients):
                values[t] += coefficient * values[t - lag]
    return values


def _fit_orders(panel: Panel, orders: np.ndarray, steps: int) -> Fields:
    *lag_orders, has_mean = orders
    values = panel.values / panel.peak
    split_indices = np.cumsum([order.max() for order in lag_orders])

    def build_filters(params: np.ndarray) -> tuple[list[LagFilter], list[LagFilter]]:
        ar, ma, seasonal_ar, seasonal_ma = map(
            _pacf_to_coefficients, np.split(params, split_indices)[:-1]
        )
        return [(ar, 1), (seasonal_ar, SEASONAL_PERIOD)], [
            (ma, 1),
            (seasonal_ma, SEASONAL_PERIOD),
        ]

    def compute_residuals(
        params: np.ndarray, values: np.ndarray, observed: np.ndarray
    ) -> np.ndarray:
        return _apply_lag_filters(
            (values - params[-1]) * observed, *build_filters(params)
        )

    param_specs = [
        np.outer((0, -0.98, 0.98), order > lag)
        for order in lag_orders
        for lag in range(order.max())
    ]
    param_specs.append(
        [
            has_mean * value
            for value in (values.mean(axis=0, where=panel.observed), -10, 10)
        ]
    )
    params = least_squares(compute_residuals, param_specs, values, panel.observed)
    residuals = compute_residuals(params, values, panel.observed)
    sse = np.square(residuals).sum(axis=0)

    ar_filters, ma_filters = build_filters(params)
    future_shocks, impulse = np.zeros((2, steps, len(sse)))
    impulse[0] = np.sqrt(sse / (panel.months - orders.sum(axis=0)))
    forecast = (
        _apply_lag_filters(
            np.vstack([residuals, future_shocks]), ma_filters, ar_filters
        )[-steps:]
        + params[-1]
    )
    impulse_response = _apply_lag_filters(impulse, ma_filters, ar_filters)
    return {
        "mse": sse / panel.months,
        "changes": forecast * panel.peak,
        "response": impulse_response * panel.peak,
    }


def _neighbor_orders(base: str, moves: Sequence[tuple[int, ...]]) -> str:
    """Build SQL for the distinct orders obtained by applying ``moves`` to ``base``, clipped to ``limits``."""
    moves_sql = "array(" + ", ".join(f"array{move}" for move in moves) + ")"
    neighbors = f"transform({moves_sql}, move -> transform(move, (by, i) -> greatest(0, least({base}[i] + by, limits[i]))))"
    return f"filter(array_distinct({neighbors}), orders -> {total('orders')} + 3 <= size(stationary))"


def _start_search(histories: DataFrame) -> DataFrame:
    """Initialize the search state and order limits for each series.

    Seasonal terms need two years of history. Series differenced at least twice get no constant, because it
    would add a quadratic or higher-order trend.
    """
    max_order = _MAX_ORDER
    max_seasonal = (
        f"if(size(history) >= {2 * SEASONAL_PERIOD}, {_MAX_SEASONAL_ORDER}, 0)"
    )
    allow_constant = "int(differenced + seasonally_differenced < 2)"
    return with_computed_columns(
        with_computed_columns(
            with_differencing(histories),
            limits=f"array({max_order}, {max_order}, {max_seasonal}, {max_seasonal}, {allow_constant})",
        ),
        best=f"CAST(NULL AS struct<aicc double, orders array<int>, fit struct<{_FIT_SCHEMA}>>)",
        tried="CAST(array() AS array<array<int>>)",
        untried=_neighbor_orders(f"array{_INITIAL_ORDERS[0]}", _INITIAL_ORDERS),
    )


def _run_search_iteration(active_df: DataFrame, horizon: Horizon) -> DataFrame:
    candidate = struct(
        {
            "aicc": aicc("size(stationary)", total("orders")),
            "orders": "orders",
            "fit": "fit",
        }
    )
    candidates_df = (
        active_df.selectExpr("*", "explode(untried) AS orders")
        .withColumn(
            "fit",
            run_kernel(
                partial(_fit_orders, steps=horizon.steps),
                _FIT_SCHEMA,
                "stationary",
                "orders",
            ),
        )
        .selectExpr(*active_df.columns, f"{candidate} AS challenger")
    )
    passthrough_columns = [
        column
        for column in active_df.columns
        if column not in ("best", "tried", "untried")
    ]
    best_df = select_best_candidates(
        candidates_df, ["challenger.aicc", "challenger.orders"]
    ).selectExpr(
        *passthrough_columns,
        "least(best, challenger) AS best",
        "concat(tried, untried) AS tried",
    )
    return with_computed_columns(
        best_df,
        untried=f"array_except({_neighbor_orders('best.orders', _MOVES)}, tried)",
    )


def _stepwise_search(histories: DataFrame, horizon: Horizon) -> DataFrame:
    active_df = _start_search(histories)
    converged_dfs = []
    while True:
        state_df = checkpoint(_run_search_iteration(active_df, horizon))
        converged_dfs.append(state_df.filter("size(untried) = 0"))
        active_df = state_df.filter("size(untried) > 0")
        if active_df.isEmpty():
            return union_all(converged_dfs)
        active_df = active_df.repartition(
            get_cpu_parallelism(histories.sparkSession), "series_key"
        )


def auto_arima(histories: DataFrame, horizon: Horizon = Horizon()) -> DataFrame:
    """Select an ARIMA model for each series and add its ``form``, ``yhat`` and ``sd``.

    ``form`` lists the orders, such as ``(0,1,1)(0,1,0)``, with a ``+c`` suffix for a mean or drift.
    """
    ar, ma, seasonal_ar, seasonal_ma, constant = (
        f"best.orders[{index}]" for index in range(5)
    )
    orders = ", ".join(
        [ar, "differenced", ma, seasonal_ar, "seasonally_differenced", seasonal_ma]
    )
    forecasts = with_computed_columns(
        _stepwise_search(histories, horizon),
        form=f"format_string('(%d,%d,%d)(%d,%d,%d)%s', {orders}, repeat('+c', {constant}))",
        yhat=invert_differences("best.fit.changes", before="history"),
        response=invert_differences("best.fit.response", before="array(0D)"),
    )
    sd = horizon.each_step(f"sqrt({total('slice(response, 1, h)', 'v * v')})")
    return with_computed_columns(forecasts, sd=sd).selectExpr(
        *histories.columns, "form", "yhat", "sd"
    )
