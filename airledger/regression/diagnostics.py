"""Least-squares regression diagnostics: goodness of fit, residual analysis and collinearity.

Functions that take a fitted model also take its training data, and return no rows unless it ``has_residuals``.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from airledger.functions.distributions import with_normal_quantile
from airledger.functions.sql import asc_nulls_last, double_literal, aliased_columns
from airledger.operators.ordering import add_row_numbers, sort_rows
from airledger.regression.ols import (
    Fit,
    predict,
    build_gram_matrix,
    gram_sums_expr,
    sweep,
)
from airledger.runtime import create_small_df

_FIT_METRICS = (
    "r2",
    "adj_r2",
    "f_statistic",
    "log_likelihood",
    "aic",
    "bic",
    "skew",
    "kurtosis",
    "jarque_bera",
    "omnibus",
    "condition_number",
)
_MIN_UNEXPLAINED_VARIANCE_RATIO = 1e-9


def _skew_z(skew: float, n: int) -> float:
    """Convert sample skewness to a z-score (D'Agostino 1970)."""
    standardized = skew * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta2_numerator = 3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3)
    beta2_denominator = (n - 2) * (n + 5) * (n + 7) * (n + 9)
    # Subtract 3 in integer arithmetic; in floating point the difference would round to zero for very large n.
    excess_kurtosis = (beta2_numerator - 3 * beta2_denominator) / beta2_denominator
    w2_minus_one = 2 * excess_kurtosis / (math.sqrt(4 + 2 * excess_kurtosis) + 2)
    return math.asinh(standardized * math.sqrt(w2_minus_one / 2)) / math.sqrt(
        math.log1p(w2_minus_one) / 2
    )


def _kurtosis_z(kurtosis: float, n: int) -> float:
    """Convert sample kurtosis to a z-score (Anscombe and Glynn 1983)."""
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    standardized = (kurtosis - 3 * (n - 1) / (n + 1)) / math.sqrt(variance)
    sqrt_beta1 = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
    sqrt_beta1 *= math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    shape = 6 + 8 / sqrt_beta1 * (2 / sqrt_beta1 + math.sqrt(1 + 4 / sqrt_beta1**2))
    cube_root = math.cbrt(
        (1 - 2 / shape) / (1 + standardized * math.sqrt(2 / (shape - 4)))
    )
    return (1 - 2 / (9 * shape) - cube_root) / math.sqrt(2 / (9 * shape))


def _compute_fit_metrics(df: DataFrame, model: Fit) -> dict[str, float]:
    condition_number = math.sqrt(
        np.linalg.eigvalsh(model.gram)[-1] * np.linalg.eigvalsh(model.inverse_gram)[-1]
    )
    if model.is_perfect:
        return {"r2": 1.0, "adj_r2": 1.0, "condition_number": condition_number}
    n, num_terms = model.n, len(model.terms)
    residuals_df = predict(df, model).selectExpr(
        "residual", "residual * residual AS square"
    )
    third_moment, fourth_moment = residuals_df.selectExpr(
        "avg(square * residual)", "avg(square * square)"
    ).first()
    skew = third_moment / model.rmse**3
    kurtosis = fourth_moment / model.rmse**4
    log_likelihood = -n / 2 * (math.log(2 * math.pi * model.sse / n) + 1)
    return {
        "r2": model.r2,
        "adj_r2": 1 - model.sse / model.sst * (n - 1) / model.degrees_of_freedom,
        "f_statistic": (model.sst - model.sse)
        / (num_terms - 1)
        / (model.sse / model.degrees_of_freedom),
        "log_likelihood": log_likelihood,
        "aic": 2 * num_terms - 2 * log_likelihood,
        "bic": num_terms * math.log(n) - 2 * log_likelihood,
        "skew": skew,
        "kurtosis": kurtosis,
        "jarque_bera": n / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4),
        "omnibus": (
            _skew_z(skew, n) ** 2 + _kurtosis_z(kurtosis, n) ** 2 if n >= 8 else None
        ),
        "condition_number": condition_number,
    }


def build_fit_report(df: DataFrame, model: Fit) -> DataFrame:
    """Return one row of goodness-of-fit, normality and conditioning metrics.

    Metrics that require nonzero residuals are null for a perfect fit.
    """
    report_rows = []
    if model.has_residuals:
        metrics = _compute_fit_metrics(df, model)
        report_rows.append((model.n, *map(metrics.get, _FIT_METRICS)))
    return create_small_df(
        df.sparkSession,
        report_rows,
        ", ".join(["n bigint", *(f"{name} double" for name in _FIT_METRICS)]),
    )


def _residuals(df: DataFrame, model: Fit) -> DataFrame:
    return predict(df, model).select("residual").filter(str(model.has_residuals))


def durbin_watson(df: DataFrame, model: Fit, order_by: Sequence[str]) -> DataFrame:
    """Compute the Durbin-Watson statistic of the residuals sorted ascending by ``order_by``; null for a perfect fit.

    The sort produces range partitions of roughly equal size. Each is reduced to one row holding its first and
    last residual and its sum of squared successive differences. A window over those few rows then adds the
    squared differences across partition boundaries.
    """
    if not model.has_residuals or model.is_perfect:
        null_rows = [(model.n, None)] if model.has_residuals else []
        return create_small_df(
            df.sparkSession, null_rows, "n bigint, durbin_watson double"
        )

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        head = np.empty(0)
        tail = np.empty(0)
        sum_squared_diffs = 0.0
        for batch in batches:
            residuals = np.concatenate([tail, batch["residual"].to_numpy()])
            head = head if len(head) else residuals[:1]
            tail = residuals[-1:]
            sum_squared_diffs += np.square(np.diff(residuals)).sum()
        if len(head):
            partition_id = TaskContext.get().partitionId()
            yield pa.record_batch(
                {
                    "stretch": [partition_id],
                    "head": head,
                    "tail": tail,
                    "within": [sum_squared_diffs],
                }
            )

    return (
        _residuals(sort_rows(df, asc_nulls_last(*order_by)), model)
        .mapInArrow(
            summarize_partition, "stretch long, head double, tail double, within double"
        )
        .selectExpr(
            "within + coalesce(pow(head - lag(tail) OVER (ORDER BY stretch), 2), 0) AS squared_steps"
        )
        .selectExpr(
            f"{model.n}L AS n",
            f"sum(squared_steps) / {double_literal(model.sse)} AS durbin_watson",
        )
    )


def summarize_prediction_bands(df: DataFrame, model: Fit, width: int = 15) -> DataFrame:
    """Aggregate actuals and residuals into prediction bands of ``width`` minutes, to plot instead of every point.

    ``y_min`` and ``y_max``, the endpoints of the identity line, come from a global window over the few band rows.
    """
    metrics = {
        "band_rows": "count(*)",
        "mean_prediction": "avg(prediction)",
        "mean_actual": f"avg({model.target})",
        "min_residual": "min(residual)",
        "max_residual": "max(residual)",
        "rmse": "sqrt(avg(residual * residual))",
    }
    return (
        predict(df, model)
        .filter(str(model.has_residuals))
        .groupBy(
            *aliased_columns(
                {"band_start": f"{width:d} * floor((prediction + 0.5) / {width:d})"}
            )
        )
        .agg(
            *aliased_columns(
                metrics
                | {"lowest": f"min({model.target})", "highest": f"max({model.target})"}
            )
        )
        .selectExpr(
            "band_start",
            *metrics,
            "min(lowest) OVER () AS y_min",
            "max(highest) OVER () AS y_max",
        )
    )


def _build_qq_points(
    quantiles_df: DataFrame, key_column: str, probability_expr: str, model: Fit
) -> DataFrame:
    residual_std = model.rmse if model.has_residuals else 0.0
    return with_normal_quantile(
        quantiles_df, probability_expr, "theoretical"
    ).selectExpr(
        key_column,
        "theoretical",
        "residual",
        f"theoretical * {double_literal(residual_std)} AS reference_line",
    )


def build_qq_table(df: DataFrame, model: Fit) -> DataFrame:
    """Build the full normal Q-Q table, with one row per residual and its ascending rank in ``place``."""
    ranked_df = add_row_numbers(
        sort_rows(_residuals(df, model), asc_nulls_last("residual")), "place"
    )
    return _build_qq_points(
        ranked_df, "place", f"place / {double_literal(model.n + 1)}", model
    )


def build_approx_qq_table(
    df: DataFrame, model: Fit, relative_error: float = 2e-4
) -> DataFrame:
    """Build an approximate normal Q-Q table in steps of 0.001, using a tree-aggregated quantile sketch."""
    permilles = range(1, 1000)
    probabilities = [permille / 1000 for permille in permilles]
    estimates = _residuals(df, model).approxQuantile(
        "residual", probabilities, relative_error
    )
    quantiles_df = create_small_df(
        df.sparkSession, zip(permilles, estimates), "permille int, residual double"
    )
    return _build_qq_points(quantiles_df, "permille", "permille / 1000", model)


def compute_collinearity(
    df: DataFrame, target: str, predictors: Sequence[str]
) -> DataFrame:
    """Compute each predictor's correlation with the target and variance inflation factor (VIF) in one pass.

    Undefined metrics are null, which happens when a column is constant or a predictor is perfectly collinear.
    """
    gram = build_gram_matrix(
        df.selectExpr(gram_sums_expr([*predictors, target])).first()[0]
    )
    centred, _ = sweep(gram, [0])

    def compute_metrics(index: int) -> tuple[float | None, float | None]:
        predictor_sst = centred[index, index]
        target_sst = centred[-1, -1]
        if predictor_sst <= 0:
            return None, None
        swept, _ = sweep(
            gram, (other for other in range(len(predictors) + 1) if other != index)
        )
        unexplained_ratio = float(swept[index, index] / predictor_sst)
        return (
            (
                centred[index, -1] / math.sqrt(predictor_sst * target_sst)
                if target_sst > 0
                else None
            ),
            (
                1 / unexplained_ratio
                if unexplained_ratio >= _MIN_UNEXPLAINED_VARIANCE_RATIO
                else None
            ),
        )

    report_rows = [
        (predictor, *compute_metrics(index))
        for index, predictor in enumerate(predictors, start=1)
    ]
    return create_small_df(
        df.sparkSession,
        report_rows,
        "predictor string, target_correlation double, vif double",
    )
