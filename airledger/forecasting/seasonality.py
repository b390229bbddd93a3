"""Yearly seasonality detection and classical seasonal decomposition."""

from pyspark.sql import DataFrame

from airledger.forecasting.series import SEASONAL_PERIOD
from airledger.functions.arrays import (
    centred,
    with_computed_columns,
    lagged_product,
    mean,
    median,
    total,
    is_non_constant,
)

# Seasonality detection requires at least two full years of history.
CAN_BE_SEASONAL = f"size(history) >= {2 * SEASONAL_PERIOD}"

NEUTRAL_OFFSETS = f"array_repeat(0D, {SEASONAL_PERIOD})"
NEUTRAL_FACTORS = f"array_repeat(1D, {SEASONAL_PERIOD})"

_MIN_SEASONAL_FACTOR = 0.05
_NORMAL_95 = 1.644853627


def seasonal_value_at(pattern: str, index: str) -> str:
    """Return the seasonal value at an index of ``history``. The pattern starts the month after the history ends."""
    return f"{pattern}[pmod({index} - size(history), {SEASONAL_PERIOD})]"


def with_seasonal_pattern(histories: DataFrame) -> DataFrame:
    """Add additive ``offsets``, multiplicative ``factors`` and seasonal ``strength`` using classical decomposition.

    The series is detrended with a centred 12-month moving average. The pattern is the median detrended value per
    calendar month, which is robust to a single missing report. Strength is the fraction of detrended variance
    explained by the offsets, adjusted for degrees of freedom. Short series get zero offsets and null factors.
    Factors are also null for series with negative values or a calendar month that is typically near zero.
    """
    half_period = SEASONAL_PERIOD // 2
    moving_average = f"({total(f'slice(history, t + 1, {SEASONAL_PERIOD})')} + (history[t + {SEASONAL_PERIOD}] - history[t]) / 2) / {SEASONAL_PERIOD}"
    trend = f"if({CAN_BE_SEASONAL}, transform(sequence(0, size(history) - {SEASONAL_PERIOD + 1}), t -> {moving_average}), NULL)"

    def monthly_medians(operator: str) -> str:
        month_indices = f"sequence(pmod(m + size(history) - {half_period}, {SEASONAL_PERIOD}), size(trend) - 1, {SEASONAL_PERIOD})"
        detrended = f"transform({month_indices}, t -> history[t + {half_period}] {operator} trend[t])"
        return (
            f"transform(sequence(0, {SEASONAL_PERIOD - 1}), m -> {median(detrended)})"
        )

    df = with_computed_columns(histories, trend=trend)
    df = with_computed_columns(
        df,
        detrended=f"transform(trend, (level, t) -> history[t + {half_period}] - level)",
        gaps=f"if({CAN_BE_SEASONAL}, {monthly_medians('-')}, {NEUTRAL_OFFSETS})",
        ratios=f"if(array_min(history) >= 0 AND array_min(trend) > 0, {monthly_medians('/')}, NULL)",
    )
    factors = f"if(array_min(ratios) > {_MIN_SEASONAL_FACTOR}D, transform(ratios, ratio -> ratio / {mean('ratios')}), NULL)"
    df = with_computed_columns(df, offsets=centred("gaps"), factors=factors)
    residuals = f"transform(detrended, (y, t) -> y - {seasonal_value_at('offsets', f't + {half_period}')})"
    residual_variance = (
        f"try_divide({total(residuals, 'v * v')}, size(trend) - {SEASONAL_PERIOD})"
    )
    detrended_variance = f"{total(centred('detrended'), 'v * v')} / (size(trend) - 1)"
    df = with_computed_columns(
        df,
        strength=f"coalesce(1 - try_divide({residual_variance}, {detrended_variance}), 0D)",
    )
    return df.selectExpr(*histories.columns, "offsets", "factors", "strength")


def with_seasonality_test(histories: DataFrame) -> DataFrame:
    """Add a ``seasonal`` flag that is true if the lag-12 autocorrelation is significant at 90% confidence."""
    df = with_computed_columns(histories, deviations=centred("history"))
    df = with_computed_columns(
        df,
        products=f"transform(sequence(0, {SEASONAL_PERIOD}), k -> {lagged_product('deviations', 'k')})",
    )
    squared_acf_sum = total(
        f"slice(products, 2, {SEASONAL_PERIOD - 1})", "pow(v / products[0], 2)"
    )
    standard_error = f"sqrt((1 + 2 * {squared_acf_sum}) / size(history))"
    is_significant = f"abs(products[{SEASONAL_PERIOD}] / products[0]) > {_NORMAL_95}D * {standard_error}"
    df = with_computed_columns(
        df,
        seasonal=f"if({CAN_BE_SEASONAL} AND {is_non_constant('history')}, {is_significant}, false)",
    )
    return df.selectExpr(*histories.columns, "seasonal")
