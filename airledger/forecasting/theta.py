"""Automatic Theta (Fiorucci, Pellegrini, Louzada, Petropoulos and Koehler 2016).

Series that test as seasonal are deseasonalized first. The method then adds a weighted linear trend to simple
exponential smoothing. The weight is 0.5 in the standard variants and fitted in the optimized ones. Static variants
fit the trend on the full history, dynamic ones on an expanding window. The variant with the lowest training error
is selected.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from airledger.forecasting import seasonality
from airledger.forecasting.kernels import Fields, Panel, least_squares, run_kernel
from airledger.forecasting.selection import TRAINING_ERROR, select_best_candidates
from airledger.forecasting.series import SEASONAL_PERIOD, Horizon
from airledger.functions.arrays import with_computed_columns
from airledger.functions.sql import explode_records, struct

_VARIANTS = [
    {"form": "'standard'", "dynamic": "false", "optimized": "false"},
    {"form": "'optimized'", "dynamic": "false", "optimized": "true"},
    {"form": "'dynamic_standard'", "dynamic": "true", "optimized": "false"},
    {"form": "'dynamic_optimized'", "dynamic": "true", "optimized": "true"},
]

# The loss often has local minima at both low and high alpha, so fit each variant from two starting points.
_STARTING_ALPHAS = "array(0.1D, 0.7D)"

# The level, mean and slope are computed after subtracting the first value from the series.
_FIT_SCHEMA = "mse double, noise double, alpha double, share double, level double, mean double, slope double"


def _smooth(
    params: np.ndarray,
    values: np.ndarray,
    time: np.ndarray,
    intercepts: np.ndarray,
    slopes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the one-step-ahead errors and the final level. ``time`` is the 1-based month index within each series."""
    alpha, trend_weight, level = params
    level_errors = np.zeros(values.shape)
    for t in range(len(values)):
        level_errors[t] = (values[t] - level) * (time[t] > 0)
        level = level + alpha * level_errors[t]
    decay = (1 - alpha) ** (time - 1)
    trend = decay * intercepts + (1 - decay * (1 - alpha)) / alpha * slopes
    return (level_errors - trend_weight * trend) * (time > 0), level


def _fit_variants(
    panel: Panel,
    dynamic: np.ndarray,
    optimized: np.ndarray,
    start: np.ndarray,
    warm_up: int,
) -> Fields:
    values = (panel.values - panel.first) / panel.peak * panel.observed
    time = panel.observed.cumsum(axis=0)
    means = values.cumsum(axis=0) / np.maximum(time, 1)
    slopes = (
        6
        * (2 * (time * values).cumsum(axis=0) - (time + 1) * time * means)
        / np.maximum(time**3 - time, 1)
    )
    expanding_coefs = (means - slopes * (time + 1) / 2, slopes)
    data = (
        values,
        time,
        *(
            np.where(dynamic, np.pad(coef, ((1, 0), (0, 0)))[:-1], coef[-1])
            for coef in expanding_coefs
        ),
    )

    search_space = {
        "alpha": (start, 0.1, 0.99),
        "share": np.where(optimized, [[0.5], [0], [1]], 0.5),
        "level": (0, -10, 10),
    }
    loss_mask = time > warm_up
    params = least_squares(
        lambda *args: _smooth(*args[:-1])[0] * args[-1],
        list(search_space.values()),
        *data,
        loss_mask,
    )
    errors, level = _smooth(params, *data)
    sse = np.square(errors * loss_mask).sum(axis=0)
    num_months = loss_mask.sum(axis=0)
    return {
        "mse": sse / num_months,
        "noise": np.sqrt(sse / (num_months - 2 - optimized)) * panel.peak,
        "alpha": params[0],
        "share": params[1],
        "level": level * panel.peak,
        "mean": means[-1] * panel.peak,
        "slope": slopes[-1] * panel.peak,
    }


def _with_seasonal_adjustment(histories: DataFrame) -> DataFrame:
    """Add ``seasonal``, the ``adjusted`` history, and the patterns (``times``, ``added``) that reseasonalize it."""
    df = with_computed_columns(
        seasonality.with_seasonal_pattern(seasonality.with_seasonality_test(histories)),
        added=f"if(seasonal AND factors IS NULL, offsets, {seasonality.NEUTRAL_OFFSETS})",
        times=f"if(seasonal AND factors IS NOT NULL, factors, {seasonality.NEUTRAL_FACTORS})",
    )
    offset, factor = (
        seasonality.seasonal_value_at(pattern, "t") for pattern in ("added", "times")
    )
    return with_computed_columns(
        df, adjusted=f"transform(history, (y, t) -> (y - {offset}) / {factor})"
    )


def _forecast_path(horizon: Horizon) -> str:
    """Forecast recursively from ``fit``. Each forecast is fed back as an observation, updating dynamic trends."""
    decay = "pow(1 - fit.alpha, n)"
    trend = f"{decay} * (now.mean - now.slope * (n + 1) / 2) + (1 - {decay} * (1 - fit.alpha)) / fit.alpha * now.slope"
    forecast = f"(now.level + fit.share * ({trend}))"
    initial_state = {
        "path": "CAST(array() AS array<double>)",
        "level": "fit.level",
        "mean": "fit.mean",
        "slope": "fit.slope",
    }
    next_state = {
        "path": f"array_append(now.path, {forecast})",
        "level": f"now.level + fit.alpha * ({forecast} - now.level)",
        "mean": f"if(dynamic, (n * now.mean + {forecast}) / (n + 1), now.mean + now.slope / 2)",
        "slope": f"if(dynamic, ((n - 1) * now.slope + 6 * ({forecast} - now.mean) / (n + 1)) / (n + 2), now.slope)",
    }
    history_lengths = f"sequence(size(history), size(history) + {horizon.steps - 1})"
    return f"aggregate({history_lengths}, {struct(initial_state)}, (now, n) -> {struct(next_state)}).path"


def auto_theta(
    histories: DataFrame, horizon: Horizon = Horizon(), warm_up_months: int = 0
) -> DataFrame:
    """Fit the Theta variants and add ``seasonal``, the selected ``form``, and its ``yhat`` and ``sd``.

    Seasonal adjustment is multiplicative where the series allows it, and additive otherwise. By default, the
    training error includes every month. Some implementations exclude the first three; set ``warm_up_months``
    to 3 to reproduce their model selection.
    """
    fit = run_kernel(
        partial(_fit_variants, warm_up=warm_up_months),
        _FIT_SCHEMA,
        "adjusted",
        "dynamic",
        "optimized",
        "start",
    )
    candidates = (
        _with_seasonal_adjustment(histories)
        .selectExpr("*", explode_records(_VARIANTS))
        .selectExpr("*", f"explode({_STARTING_ALPHAS}) AS start")
        .withColumn("fit", fit)
    )
    best_fits = with_computed_columns(
        select_best_candidates(
            candidates, [TRAINING_ERROR, "dynamic", "optimized", "start"]
        ),
        path=_forecast_path(horizon),
    )
    offset, factor = (
        f"{pattern}[(h - 1) % {SEASONAL_PERIOD}]" for pattern in ("added", "times")
    )
    forecasts = with_computed_columns(
        best_fits,
        yhat=horizon.each_step(f"(adjusted[0] + path[h - 1]) * {factor} + {offset}"),
        sd=horizon.each_step(
            f"fit.noise * sqrt(1 + (h - 1) * fit.alpha * fit.alpha) * {factor}"
        ),
    )
    return forecasts.selectExpr(*histories.columns, "seasonal", "form", "yhat", "sd")
