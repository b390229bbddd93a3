"""Automatic exponential smoothing (Hyndman, Koehler, Snyder and Grose 2002).

Every eligible model is fitted to each series by maximum likelihood, and the one with the lowest AICc is
selected. Seasonal states are initialized by classical decomposition; all other states are estimated.
"""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from airledger.forecasting import seasonality
from airledger.forecasting.kernels import Fields, Panel, least_squares, run_kernel
from airledger.forecasting.selection import aicc, select_best_candidates
from airledger.forecasting.series import SEASONAL_PERIOD, Horizon
from airledger.functions.arrays import with_computed_columns, total
from airledger.functions.sql import explode_records, text

# Number of parameters that each trend and seasonal type adds beyond alpha and the initial level.
_TREND_PARAM_COUNTS = {"N": 0, "A": 2, "Ad": 3}
_SEASONAL_PARAM_COUNTS = {"N": 0, "A": SEASONAL_PERIOD, "M": SEASONAL_PERIOD}

# Additive errors with multiplicative seasonality are numerically unstable and are excluded, as is customary.
_MODEL_SPECS = [
    {
        "error": text(error),
        "trend": text(trend),
        "season": text(season),
        "parameters": str(
            2 + _TREND_PARAM_COUNTS[trend] + _SEASONAL_PARAM_COUNTS[season]
        ),
    }
    for error, trend, season in product(
        "AM", _TREND_PARAM_COUNTS, _SEASONAL_PARAM_COUNTS
    )
    if (error, season) != ("A", "M")
]

_FIT_SCHEMA = (
    "mse double, scale double, alpha double, beta double, gamma double, phi double, typical_size double, "
    "level double, growth double, offsets array<double>, factors array<double>"
)


def _smooth(
    params: np.ndarray,
    values: np.ndarray,
    observed: np.ndarray,
    model_flags: np.ndarray,
    offsets: np.ndarray,
    factors: np.ndarray,
) -> tuple[np.ndarray, Fields]:
    """Return the one-step errors and final states. Unused components have neutral values and zero weight."""
    alpha, beta_star, gamma_star, phi, level, growth = params
    beta = alpha * beta_star
    gamma = (1 - alpha) * gamma_star
    multiplicative_error, additive_season, multiplicative_season = model_flags
    offset_weight = gamma * additive_season
    factor_weight = gamma * multiplicative_season
    errors = np.zeros(values.shape)
    offsets = offsets.copy()
    factors = factors.copy()
    for t in range(-observed.any(axis=1).sum(), 0):
        month = t % SEASONAL_PERIOD
        damped_growth = np.where(observed[t], phi * growth, growth)
        predicted_level = level + damped_growth * observed[t]
        errors[t] = (
            values[t] - predicted_level * factors[month] - offsets[month]
        ) * observed[t]
        deseasonalized_error = errors[t] / factors[month]
        level = predicted_level + alpha * deseasonalized_error
        growth = damped_growth + beta * deseasonalized_error
        offsets[month] += offset_weight * errors[t]
        factors[month] += factor_weight * errors[t] / np.maximum(predicted_level, 1e-9)

    # Rescale relative errors so that likelihoods are comparable between multiplicative and additive error models.
    error_scale = np.where(
        observed & multiplicative_error, np.maximum(values - errors, 1e-9), 1
    )
    geometric_mean = np.exp(np.log(error_scale).sum(axis=0) / observed.sum(axis=0))
    model = {
        "alpha": alpha,
        "beta": beta,
        "gamma": gamma,
        "phi": phi,
        "typical_size": geometric_mean,
    }
    states = {"level": level, "growth": growth, "offsets": offsets, "factors": factors}
    return errors / error_scale * geometric_mean, model | states


def _fit_models(
    panel: Panel,
    error: np.ndarray,
    trend: np.ndarray,
    season: np.ndarray,
    offsets: np.ndarray,
    factors: np.ndarray,
) -> Fields:
    values = panel.values / panel.peak
    first_year = panel.observed & (panel.observed.cumsum(axis=0) <= SEASONAL_PERIOD)
    param_specs = {
        "alpha": (0.3, 1e-4, 0.9999),
        "beta_share": np.outer((0.1, 1e-4, 1), trend != "N"),
        "gamma_share": np.outer((0.05, 1e-4, 1), season != "N"),
        "phi": np.where(trend == "Ad", [[0.95], [0.8], [0.98]], 1),
        "level": (values.mean(axis=0, where=first_year), -10, 10),
        "growth": np.outer((0, -10, 10), trend != "N"),
    }
    model_flags = np.array([error == "M", season == "A", season == "M"])
    data = (values, panel.observed, model_flags, offsets / panel.peak, factors)
    errors, fitted = _smooth(
        least_squares(
            lambda *args: _smooth(*args)[0], list(param_specs.values()), *data
        ),
        *data,
    )
    return {
        "mse": np.square(errors).sum(axis=0) / panel.months,
        "scale": panel.peak,
        **fitted,
    }


def _candidates(histories: DataFrame) -> DataFrame:
    return (
        seasonality.with_seasonal_pattern(histories)
        .selectExpr("*", explode_records(_MODEL_SPECS))
        .filter(f"season = 'N' OR {seasonality.CAN_BE_SEASONAL}")
        .filter("season <> 'M' OR factors IS NOT NULL")
        .filter("error = 'A' OR array_min(history) > 0")
        .filter("size(history) >= parameters + 3")
        .selectExpr(
            *histories.columns,
            *_MODEL_SPECS[0],
            f"if(season = 'A', offsets, {seasonality.NEUTRAL_OFFSETS}) AS offsets",
            f"if(season = 'M', factors, {seasonality.NEUTRAL_FACTORS}) AS factors",
            "concat_ws(',', error, trend, season) AS form",
        )
    )


def _with_forecast(fits: DataFrame, horizon: Horizon) -> DataFrame:
    """Forecast from the final states. ``sd`` is exact for additive models and a first-order approximation otherwise.

    A shock has weight 1 at its own step and weight ``carried[j - 1]`` after ``j`` steps.
    """
    factor, offset = (
        f"fit.{pattern}[(h - 1) % {SEASONAL_PERIOD}]"
        for pattern in ("factors", "offsets")
    )
    phi_sum = total("sequence(1, h)", "pow(fit.phi, v)")
    fits = with_computed_columns(
        fits,
        yhat=horizon.each_step(
            f"fit.scale * ((fit.level + {phi_sum} * fit.growth) * {factor} + {offset})"
        ),
        carried=horizon.each_step(
            f"fit.alpha + fit.beta * {phi_sum} + if(h % {SEASONAL_PERIOD} = 0, fit.gamma, 0)"
        ),
        noise="sqrt(fit.mse * size(history) / (size(history) - parameters))",
    )
    error_scale = "if(error = 'M', yhat[h - 1] / fit.typical_size, fit.scale)"
    fits = with_computed_columns(
        fits, shocks=horizon.each_step(f"noise * {error_scale} / {factor}")
    )
    variance = total(
        "sequence(1, h)", "pow(shocks[v - 1] * if(v = h, 1, carried[h - v - 1]), 2)"
    )
    return with_computed_columns(
        fits, sd=horizon.each_step(f"abs({factor}) * sqrt({variance})")
    )


def auto_ets(histories: DataFrame, horizon: Horizon = Horizon()) -> DataFrame:
    """Add the best ETS model's ``form`` (error, trend and season, such as ``M,Ad,M``), ``yhat`` and ``sd``."""
    fit = run_kernel(
        _fit_models,
        _FIT_SCHEMA,
        "history",
        "error",
        "trend",
        "season",
        "offsets",
        "factors",
    )
    best_df = select_best_candidates(
        _candidates(histories).withColumn("fit", fit),
        [aicc("size(history)", "parameters"), "form"],
    )
    return _with_forecast(best_df, horizon).selectExpr(
        *histories.columns, "form", "yhat", "sd"
    )
