"""Single-pass ordinary least squares (OLS) regression.

Spark aggregates the Gram matrix (the sums of pairwise column products), which is sufficient for a linear fit.
That small matrix is solved in exact rational arithmetic, so solving adds no rounding error. Sums of whole minutes
and miles are also exact below 2 ** 53; a perfect fit or a collinear predictor then yields an exact zero.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from airledger.errors import ValidationError
from airledger.functions.distributions import student_critical_value, student_p_value
from airledger.functions.sql import double_literal
from airledger.runtime import create_small_df

CONSTANT = "const"

# A column is treated as collinear if the others leave at most this fraction of its sum of squares unexplained.
_COLLINEARITY_TOLERANCE = Fraction(1, 10**12)
_PERFECT_FIT_MSE = 1e-8
_MIN_P_VALUE = 1e-9


def gram_sums_expr(columns: Sequence[str], weight: str = "1D") -> str:
    """Build a SQL aggregate for the upper triangle of the Gram matrix of a constant and ``columns``, as an array."""
    factors = ["1D", *(f"double({column})" for column in columns)]
    sum_exprs = (
        f"coalesce(sum({weight} * {a} * {b}), 0D)"
        for a, b in combinations_with_replacement(factors, 2)
    )
    return f"array({', '.join(sum_exprs)})"


def build_gram_matrix(gram_sums: Sequence[float]) -> np.ndarray:
    """Expand the result of ``gram_sums_expr`` into a symmetric matrix of fractions."""
    if not all(map(math.isfinite, gram_sums)):
        raise ValidationError("the regression's columns hold NaN or infinite values")
    size = math.isqrt(2 * len(gram_sums))
    matrix = np.empty((size, size), dtype=object)
    upper_indices = np.triu_indices(size)
    matrix[upper_indices] = matrix.T[upper_indices] = [
        Fraction(value) for value in gram_sums
    ]
    return matrix


def sweep(
    gram: np.ndarray, predictor_indices: Iterable[int]
) -> tuple[np.ndarray, bool]:
    """Regress all other columns on those at ``predictor_indices`` using the sweep operator (Goodnight 1979).

    In the result, each remaining column has its residual sum of squares on the diagonal and its coefficients
    in the predictors' rows. The predictor block holds its negated inverse. Collinear predictors are skipped;
    the returned flag is true if there were none.
    """
    swept, is_full_rank = gram.copy(), True
    for index in predictor_indices:
        pivot = swept[index, index]
        row = swept[index].copy()
        if pivot <= _COLLINEARITY_TOLERANCE * gram[index, index]:
            is_full_rank = False
            continue
        swept -= np.outer(row, row) / pivot
        swept[index, :] = swept[:, index] = row / pivot
        swept[index, index] = -1 / pivot
    return swept, is_full_rank


@dataclass(frozen=True)
class Fit:
    """The result of a least-squares fit. If ``is_unique`` is false, only ``n`` is meaningful.

    ``sse`` and ``sst`` are the residual and the centred total sum of squares. ``gram`` is the Gram
    matrix of the terms and ``inverse_gram`` its inverse.
    """

    target: str
    predictors: tuple[str, ...]
    n: int
    is_unique: bool
    coefficients: np.ndarray
    sse: float
    sst: float
    gram: np.ndarray
    inverse_gram: np.ndarray

    @classmethod
    def solve(
        cls, augmented_gram: np.ndarray, target: str, predictors: Sequence[str]
    ) -> "Fit":
        """Fit a model from the Gram matrix of the constant, the predictors and the target, in that order."""
        swept, is_unique = sweep(augmented_gram, range(len(predictors) + 1))
        centred, _ = sweep(augmented_gram, [0])
        return cls(
            target,
            tuple(predictors),
            n=int(augmented_gram[0, 0]),
            is_unique=is_unique,
            coefficients=swept[:-1, -1].astype(float),
            sse=max(float(swept[-1, -1]), 0.0),
            sst=max(float(centred[-1, -1]), 0.0),
            gram=augmented_gram[:-1, :-1].astype(float),
            inverse_gram=-swept[:-1, :-1].astype(float),
        )

    @property
    def terms(self) -> tuple[str, ...]:
        """The names of the coefficients."""
        return (CONSTANT, *self.predictors)

    @property
    def degrees_of_freedom(self) -> int:
        """The residual degrees of freedom."""
        return self.n - len(self.terms)

    @property
    def has_residuals(self) -> bool:
        """Whether the fit is unique and has more rows than terms, so that its residuals are meaningful."""
        return self.is_unique and self.degrees_of_freedom > 0

    @property
    def is_perfect(self) -> bool:
        """Whether the residuals are only rounding error, as when the delay causes sum to the total delay."""
        return self.sse / self.n < _PERFECT_FIT_MSE

    @property
    def r2(self) -> float | None:
        """The fraction of the target's variance explained by the model; None if the target is constant."""
        return 1 - self.sse / self.sst if self.sst else None

    @property
    def rmse(self) -> float:
        """The root mean squared error, which is also the standard deviation of the residuals."""
        return math.sqrt(self.sse / self.n)


def linear_predictor_expr(
    coefficients: Iterable[float], predictors: Sequence[str]
) -> str:
    """Build a SQL expression for the intercept plus the weighted sum of the predictors."""
    return " + ".join(
        f"{double_literal(value)} * {term}"
        for value, term in zip(coefficients, ("1", *predictors), strict=True)
    )


def fit(df: DataFrame, target: str, predictors: Sequence[str]) -> Fit:
    """Regress the target on the predictors with an intercept. None of these columns may contain nulls."""
    gram_sums = df.selectExpr(gram_sums_expr([*predictors, target])).first()[0]
    return Fit.solve(build_gram_matrix(gram_sums), target, predictors)


def predict(df: DataFrame, model: Fit) -> DataFrame:
    """Add ``prediction`` and ``residual`` columns. Returns no rows if the fit is not unique."""
    scored_df = df.selectExpr(
        "*",
        f"{linear_predictor_expr(model.coefficients, model.predictors)} AS prediction",
    )
    return scored_df.selectExpr("*", f"{model.target} - prediction AS residual").filter(
        str(model.is_unique)
    )


def _inference(model: Fit, confidence: float) -> Iterable[tuple]:
    if not model.has_residuals:
        yield from [(None,) * 5] * len(model.terms)
        return
    variance = 0.0 if model.is_perfect else model.sse / model.degrees_of_freedom
    t_critical = student_critical_value(confidence, model.degrees_of_freedom)
    for coefficient, std_error in zip(
        model.coefficients, np.sqrt(variance * np.diag(model.inverse_gram)), strict=True
    ):
        t_value = p_value = None
        if std_error:
            t_value = coefficient / std_error
            p_value = student_p_value(t_value, model.degrees_of_freedom)
            p_value = p_value if p_value >= _MIN_P_VALUE else 0.0
        yield std_error, t_value, p_value, coefficient - t_critical * std_error, coefficient + t_critical * std_error


def summary(spark: SparkSession, model: Fit, confidence: float = 0.95) -> DataFrame:
    """Return one row per term: coefficient, classical standard error, t-test, confidence interval, n, R^2 and RMSE.

    A perfect fit has zero standard errors, so its t-values and p-values are null. Returns no rows if the fit
    is not unique.
    """
    terms = (
        zip(model.terms, model.coefficients, _inference(model, confidence), strict=True)
        if model.is_unique
        else ()
    )
    return create_small_df(
        spark,
        [
            (term, coefficient, *stats, model.n, model.r2, model.rmse)
            for term, coefficient, stats in terms
        ],
        "term string, coefficient double, std_error double, t_value double, p_value double, "
        "ci_low double, ci_high double, n bigint, r2 double, rmse double",
    )
