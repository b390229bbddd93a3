"""Baseline models: random walk, simple exponential smoothing (SES) and the standard Theta method."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from airledger.forecasting.kernels import Fields, Panel, run_kernel
from airledger.forecasting.series import Horizon
from airledger.functions.arrays import with_computed_columns, differences, mean, slope

# SQL for each model's ``h``-step-ahead forecast, using the columns added by ``fit_baselines``.
POINT_FORECASTS = {
    "random_walk": "history[months - 1]",
    "smoothing": "level",
    "theta": "level + slope / 2 * (h - 1 + (1 - pow(1 - alpha, months)) / alpha)",
}

EPSILON = 1e-9
_LEAST_ALPHA, _MOST_ALPHA = 0.0001, 0.9999


def _first_differences(panel: Panel) -> np.ndarray:
    """Return month-over-month differences, used in the SES recursion ``e[t] = diff[t] + (1 - alpha) * e[t - 1]``."""
    return np.diff(panel.values, axis=0) * panel.observed[:-1]


def _fit_ses_fixed_level(panel: Panel, origins: int) -> Fields:
    alphas = np.arange(10, 100) / 100
    series_idx = panel.series
    errors, sse = np.zeros((2, len(alphas), len(series_idx)))
    fits = {
        name: np.zeros((origins, len(series_idx))) for name in ("alpha", "level", "sse")
    }
    for lag, diff in zip(
        range(len(panel.values) - 2, -1, -1), _first_differences(panel), strict=True
    ):
        errors = diff + (1 - alphas[:, None]) * errors
        sse += errors * errors
        if lag < origins:
            best_idx = np.argmax(
                sse <= sse.min(axis=0) + EPSILON * (1 + sse.min(axis=0)), axis=0
            )
            fits["alpha"][lag], fits["sse"][lag] = (
                alphas[best_idx],
                sse[best_idx, series_idx],
            )
            fits["level"][lag] = (
                panel.values[-1 - lag]
                - (1 - alphas[best_idx]) * errors[best_idx, series_idx]
            )
    return fits


def _fit_ses_optimal_level(panel: Panel) -> Fields:
    """Fit SES by optimizing both alpha and the initial level.

    The SSE can have several local minima, so alpha is found by a grid search with two refinements. The grids
    are uniform in arccos(1 - alpha), where the SSE has roughly constant curvature. The errors are linear in
    the initial level, so tracking their ``sensitivity`` to it gives the optimal level in closed form.
    """
    center = np.full(len(panel.series), np.pi / 4)
    radius = np.pi / 4
    for grid_size in (49, 11, 11):
        angles = np.clip(
            center + radius * np.linspace(-1, 1, grid_size)[:, None], 0, np.pi / 2
        )
        alphas = np.clip(1 - np.cos(angles), _LEAST_ALPHA, _MOST_ALPHA)
        decay, sensitivity, (errors, sse, cross_term) = (
            1 - alphas,
            np.ones(alphas.shape),
            np.zeros((3, *alphas.shape)),
        )
        for diff, observed in zip(_first_differences(panel), panel.observed):
            errors = diff + decay * errors
            sensitivity = np.where(observed, decay * sensitivity, 1)
            sse += errors * errors
            cross_term += errors * sensitivity
        level_shift = cross_term * (1 - decay**2) / (1 - (decay * sensitivity) ** 2)
        sse -= level_shift * cross_term
        best_idx = sse.argmin(axis=0), panel.series
        center = angles[best_idx]
        radius = 2 * radius / (grid_size - 1)
    return {
        "alpha": alphas[best_idx],
        "initial_level": panel.first + level_shift[best_idx],
        "sse": np.where(sse[best_idx] < EPSILON, 0, sse[best_idx]),
        "level": panel.values[-1]
        - (decay * (errors - sensitivity * level_shift))[best_idx],
    }


def _with_forecast(fits: DataFrame, horizon: Horizon, yhat: str, sd: str) -> DataFrame:
    return with_computed_columns(
        fits, yhat=horizon.each_step(yhat), sd=horizon.each_step(sd)
    )


def fit_baselines(
    histories: DataFrame, origins: int = 1, min_months: int = 3
) -> DataFrame:
    """Fit all three baselines as of each of the last ``origins`` months, returning one row per series and origin.

    Adds ``months`` (the training length), ``slope``, and the SES ``alpha``, ``level`` and ``sse``. The level
    is initialized to the first value, and alpha is the smallest value from 0.10 to 0.99 that minimizes the SSE.
    All origins are fitted in a single pass over the series.
    """
    kernel = partial(_fit_ses_fixed_level, origins=origins)
    fit = run_kernel(
        kernel, "alpha array<double>, level array<double>, sse array<double>", "history"
    )
    fits = (
        histories.withColumn("fit", fit)
        .selectExpr(
            "*",
            "posexplode(arrays_zip(fit.alpha, fit.level, fit.sse)) AS (months_back, origin)",
        )
        .selectExpr(
            *histories.columns, "size(history) - months_back AS months", "origin.*"
        )
        .filter(f"months >= {min_months:d}")
    )
    return with_computed_columns(fits, slope=slope("history", "months"))


def random_walk(histories: DataFrame, horizon: Horizon = Horizon()) -> DataFrame:
    """Forecast with ARIMA(0,1,0): repeat the last value, with ``sd`` growing as the square root of the step."""
    fits = with_computed_columns(
        histories, mean_square=mean(differences("history"), "v * v")
    )
    return _with_forecast(
        fits, horizon, "element_at(history, -1)", "sqrt(mean_square * h)"
    )


def simple_smoothing(histories: DataFrame, horizon: Horizon = Horizon()) -> DataFrame:
    """Forecast with ETS(A,N,N), adding the fitted ``alpha`` and ``initial_level`` and the minimized ``sse``."""
    fit = run_kernel(
        _fit_ses_optimal_level,
        "alpha double, initial_level double, sse double, level double",
        "history",
    )
    fits = histories.withColumn("fit", fit).selectExpr(*histories.columns, "fit.*")
    return _with_forecast(
        fits,
        horizon,
        "level",
        "sqrt(sse / (size(history) - 2) * (1 + (h - 1) * alpha * alpha))",
    )


def standard_theta(histories: DataFrame, horizon: Horizon = Horizon()) -> DataFrame:
    """Forecast with SES plus a drift of half the series' slope (Hyndman and Billah 2003). Adds ``alpha``."""
    sd = "sqrt(sse / (months - 1) * (1 + (h - 1) * alpha * alpha))"
    return _with_forecast(
        fit_baselines(histories), horizon, POINT_FORECASTS["theta"], sd
    )
