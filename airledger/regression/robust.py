"""Linear regression with the Huber loss, which is robust to outliers and misreported flights.

MLlib's Huber regression estimates the threshold's scale jointly with the coefficients. Here the threshold is a
fixed number of minutes, so the loss is minimized directly, with one aggregation per iteration.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from airledger.errors import ConvergenceError
from airledger.functions.flights import ON_TIME_MINUTES
from airledger.functions.sql import double_literal
from airledger.regression import ols
from airledger.runtime import create_small_df

_MAX_PASSES = 200
_CONVERGENCE_TOLERANCE_MINUTES = 1e-8


@dataclass(frozen=True)
class _LossEvaluation:
    """The loss, negative gradient (``downhill``) and curvature matrices at the given coefficients.

    ``near`` is the Gram matrix of the rows within the threshold, which is the exact Hessian. ``far`` is the
    Gram matrix of the remaining rows, weighted as in iteratively reweighted least squares (IRLS).
    """

    coefficients: np.ndarray
    loss: float
    downhill: np.ndarray
    near: np.ndarray
    far: np.ndarray


def _evaluate_loss(
    df: DataFrame, ols_fit: ols.Fit, threshold: float, coefficients: np.ndarray
) -> _LossEvaluation:
    threshold_expr = double_literal(threshold)
    loss, negative_gradient, inlier_gram, outlier_gram = (
        df.selectExpr(
            "*",
            f"{ols_fit.target} - ({ols.linear_predictor_expr(coefficients, ols_fit.predictors)}) AS residual",
        )
        .selectExpr(
            "*",
            f"greatest(-{threshold_expr}, least({threshold_expr}, residual)) AS clipped",
        )
        .selectExpr(
            "sum(clipped * (residual - clipped / 2))",
            f"array({', '.join(f'sum(clipped * {term})' for term in ('1', *ols_fit.predictors))})",
            ols.gram_sums_expr(
                ols_fit.predictors, weight="if(clipped = residual, 1D, 0D)"
            ),
            ols.gram_sums_expr(
                ols_fit.predictors,
                weight="if(clipped = residual, 0D, clipped / residual)",
            ),
        )
        .first()
    )
    inlier_gram, outlier_gram = (
        ols.build_gram_matrix(sums).astype(float)
        for sums in (inlier_gram, outlier_gram)
    )
    return _LossEvaluation(
        coefficients, loss, np.array(negative_gradient), inlier_gram, outlier_gram
    )


def _minimize_loss(df: DataFrame, ols_fit: ols.Fit, threshold: float) -> np.ndarray:
    """Minimize the Huber loss with Newton's method, which reaches the minimum once the inlier set is correct.

    ``damping`` blends the Newton step with IRLS, which converges slowly but never increases the loss.
    """
    best = _evaluate_loss(df, ols_fit, threshold, ols_fit.coefficients)
    damping = 1e-2
    for _ in range(_MAX_PASSES):
        step = np.linalg.solve(best.near + damping * best.far, best.downhill)
        if step @ ols_fit.gram @ step / ols_fit.n < _CONVERGENCE_TOLERANCE_MINUTES**2:
            return best.coefficients + step
        trial = _evaluate_loss(df, ols_fit, threshold, best.coefficients + step)
        if trial.loss <= best.loss * (1 + 1e-12) or damping == 1:
            best, damping = trial, max(damping / 30, 1e-6)
        else:
            damping = min(damping * 10, 1)
    raise ConvergenceError(f"the robust fit did not settle in {_MAX_PASSES} passes")


def fit_huber(
    df: DataFrame,
    target: str,
    predictors: Sequence[str],
    threshold: float = ON_TIME_MINUTES,
) -> DataFrame:
    """Fit a Huber regression and return one row per term with its coefficient and ``n``.

    The loss is quadratic for residuals up to ``threshold`` and linear beyond it. Returns no rows if the terms
    are linearly dependent.
    """
    ols_fit = ols.fit(df, target, predictors)
    terms = (
        zip(ols_fit.terms, _minimize_loss(df, ols_fit, threshold), strict=True)
        if ols_fit.is_unique
        else ()
    )
    report_rows = [(term, coefficient, ols_fit.n) for term, coefficient in terms]
    return create_small_df(
        df.sparkSession, report_rows, "term string, coefficient double, n bigint"
    )
