"""Differencing to make a series stationary, and the inverse transform for its forecasts."""

from pyspark.sql import DataFrame

from airledger.forecasting.seasonality import with_seasonal_pattern
from airledger.forecasting.series import SEASONAL_PERIOD
from airledger.functions.arrays import (
    centred,
    with_computed_columns,
    differences,
    lagged_product,
    total,
    is_non_constant,
)
from airledger.functions.sql import double_literal, struct

_MAX_DIFFERENCES = 2
_SEASONAL_STRENGTH_THRESHOLD = 0.64
_KPSS_5_PERCENT = 0.463


def _kpss_rejects_stationarity(deviations: str) -> str:
    """Build a SQL predicate for whether the KPSS test rejects level stationarity of a mean-centered series."""
    n = f"size({deviations})"
    initial = struct({"sum": "0D", "squares": "0D"})
    merge = struct(
        {"sum": "walk.sum + v", "squares": "walk.squares + pow(walk.sum + v, 2)"}
    )
    cumsum_squares = f"aggregate({deviations}, {initial}, (walk, v) -> {merge}).squares"
    lags = f"int(3 * sqrt({n}) / 13)"
    weight = f"if(k = 0, 1, 2 - 2 * k / ({lags} + 1))"
    long_run_squares = total(
        f"transform(sequence(0, {lags}), k -> {weight} * {lagged_product(deviations, 'k')})"
    )
    return f"({is_non_constant(deviations)} AND {cumsum_squares} > {double_literal(_KPSS_5_PERCENT)} * {n} * {long_run_squares})"


def with_differencing(histories: DataFrame) -> DataFrame:
    """Add the ``stationary`` series and its differencing orders, ``seasonally_differenced`` and ``differenced``.

    Strongly seasonal series get one seasonal difference. First differences are then applied while the KPSS
    test rejects stationarity, up to ``_MAX_DIFFERENCES`` times.
    """
    passthrough_columns = [*histories.columns, "seasonally_differenced"]
    df = with_computed_columns(
        with_seasonal_pattern(histories),
        seasonally_differenced=f"int(strength > {double_literal(_SEASONAL_STRENGTH_THRESHOLD)})",
        differenced="0",
    )
    df = with_computed_columns(
        df,
        stationary=f"if(seasonally_differenced = 1, {differences('history', SEASONAL_PERIOD)}, history)",
    )
    for _ in range(_MAX_DIFFERENCES):
        df = with_computed_columns(df, deviations=centred("stationary"))
        df = with_computed_columns(df, wanders=_kpss_rejects_stationarity("deviations"))
        df = with_computed_columns(
            df, steadier=f"if(wanders, {differences('stationary')}, stationary)"
        )
        df = df.selectExpr(
            *passthrough_columns,
            "differenced + int(wanders) AS differenced",
            "steadier AS stationary",
        )
    return df


def invert_differences(diffs: str, before: str) -> str:
    """Build SQL that integrates ``diffs`` back to the original scale, continuing from the array ``before``."""

    def lagged_value(lag: int) -> str:
        return f"coalesce(try_element_at(path, -{lag}), 0D)"

    def seasonal_difference(lag: int) -> str:
        return f"({lagged_value(lag)} - seasonally_differenced * {lagged_value(lag + SEASONAL_PERIOD)})"

    next_value = (
        f"change + seasonally_differenced * {lagged_value(SEASONAL_PERIOD)} + differenced * {seasonal_difference(1)}"
        f" - int(differenced = 2) * {seasonal_difference(2)}"
    )
    integrated = f"aggregate({diffs}, {before}, (path, change) -> array_append(path, {next_value}))"
    return f"slice({integrated}, size({before}) + 1, size({diffs}))"
