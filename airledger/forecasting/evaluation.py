"""Forecast evaluation against actuals, backtesting and best-model selection."""

from pyspark.sql import DataFrame

from airledger.forecasting.arima import auto_arima
from airledger.forecasting.baselines import EPSILON, POINT_FORECASTS, fit_baselines
from airledger.forecasting.ets import auto_ets
from airledger.forecasting.selection import MIN_MONTHS
from airledger.forecasting.series import (
    Horizon,
    flight_series,
    explode_forecasts,
    build_histories,
)
from airledger.forecasting.theta import auto_theta
from airledger.functions.arrays import with_computed_columns, mean
from airledger.functions.sql import (
    explode_records,
    double_literal,
    aliased_columns,
    text,
)
from airledger.operators.combining import union_all
from airledger.runtime import checkpoint, run_concurrently
from airledger.schemas import ROUTE_COLUMNS

SELECTED_MODELS = {"arima": auto_arima, "ets": auto_ets, "theta": auto_theta}


def _zero_if_negligible(value: str) -> str:
    return f"if(abs({value}) < {double_literal(EPSILON)}, 0D, {value})"


def _baseline_forecasts(fits: DataFrame, steps: int) -> DataFrame:
    """Return one row per fit and baseline ``model``, with its ``yhat``."""
    models = (
        {
            "model": text(model),
            "yhat": f"transform(sequence(1, {steps}), h -> {formula})",
        }
        for model, formula in POINT_FORECASTS.items()
    )
    return fits.selectExpr("*", explode_records(models))


def with_holdout_error(forecasts: DataFrame, tie_margin: float = EPSILON) -> DataFrame:
    """Add the holdout ``mae`` for each series and ``model``, and flag the ``best`` model per series.

    Models within ``tie_margin`` of the lowest error are tied, and ties are broken by model name.
    """
    series_window = "OVER (PARTITION BY series_key)"
    absolute_errors = "transform(actuals, (actual, index) -> abs(actual - yhat[index]))"
    return (
        with_computed_columns(forecasts, mae=mean(absolute_errors))
        .selectExpr(
            "*",
            f"mae <= min(mae) {series_window} + {double_literal(tie_margin)} AS contends",
        )
        .selectExpr(
            "*", f"model = min(if(contends, model, NULL)) {series_window} AS best"
        )
        .selectExpr(*forecasts.columns, f"{_zero_if_negligible('mae')} AS mae", "best")
    )


def compare_baselines(histories: DataFrame, horizon: Horizon = Horizon()) -> DataFrame:
    """Return one row per series and baseline ``model``, with its ``yhat``, holdout ``mae`` and ``best`` flag."""
    return with_holdout_error(
        _baseline_forecasts(fit_baselines(histories), horizon.steps)
    )


def backtest(
    histories: DataFrame, horizon: Horizon = Horizon(), cutoffs: int = 12
) -> DataFrame:
    """Refit the baselines at each of the last ``cutoffs`` months and return the MAE per series, model and step."""
    return (
        _baseline_forecasts(fit_baselines(histories, origins=cutoffs), horizon.holdout)
        .selectExpr("*", f"explode(sequence(1, {horizon.holdout})) AS step")
        .selectExpr("*", "concat(history, actuals)[months + step - 1] AS actual")
        .groupBy("series_key", "model", "step")
        .agg(
            *aliased_columns(
                {
                    "cutoffs": "int(count(*))",
                    "mae": _zero_if_negligible("avg(abs(actual - yhat[step - 1]))"),
                }
            )
        )
        .select("series_key.*", "model", "step", "cutoffs", "mae")
    )


def forecast_routes(flights: DataFrame, horizon: Horizon = Horizon()) -> DataFrame:
    """Forecast the months after the holdout for each airline and route, using its best baseline."""
    histories = build_histories(
        flight_series(flights, ["airline", *ROUTE_COLUMNS], horizon.cutoff.year),
        horizon,
    )
    return (
        compare_baselines(histories, horizon)
        .filter("best")
        .selectExpr("*", "posexplode(yhat) AS (index, value)")
        .filter(f"index >= {horizon.holdout}")
        .selectExpr("*", f"{horizon.month('index + 1')} AS ds")
        .selectExpr(
            "series_key.*",
            "ds",
            "model",
            "mae",
            f"{_zero_if_negligible('value')} AS yhat",
        )
    )


def compare_selected_models(
    series_df: DataFrame, horizon: Horizon = Horizon()
) -> DataFrame:
    """Forecast every series with automatic ARIMA, ETS and Theta, and compare them on the holdout.

    Returns one row per series, model and step. The models are not refitted after the holdout.
    """
    histories = checkpoint(build_histories(series_df, horizon, MIN_MONTHS))

    def run_model(model: str) -> DataFrame:
        model_df = SELECTED_MODELS[model](histories, horizon)
        return checkpoint(
            model_df.selectExpr(
                *histories.columns, f"{text(model)} AS model", "form", "yhat", "sd"
            )
        )

    forecasts = union_all(
        run_concurrently(series_df.sparkSession, run_model, SELECTED_MODELS).values()
    )
    detail_columns = ("model", "form", "mae", "best", "phase", "actual")
    key_columns = histories.select("series_key.*").columns
    return explode_forecasts(
        with_holdout_error(forecasts, tie_margin=0), horizon, detail_columns
    ).select(
        *key_columns,
        "model",
        "form",
        "step",
        "ds",
        "phase",
        "actual",
        "yhat",
        *horizon.bounds,
        "mae",
        "best",
    )


def to_wide_format(forecasts: DataFrame, horizon: Horizon = Horizon()) -> DataFrame:
    """Pivot the ``compare_selected_models`` output to one row per series and month, with three columns per model."""
    key_columns = forecasts.columns[: forecasts.columns.index("model")]
    aggregations = {
        model + suffix: f"max(if(model = {text(model)}, {value}, NULL))"
        for model in SELECTED_MODELS
        for suffix, value in {
            "": "yhat",
            **{f"_{bound}": bound for bound in horizon.bounds},
        }.items()
    }
    return forecasts.groupBy(*key_columns, "ds", "phase", "actual").agg(
        *aliased_columns(aggregations)
    )
