"""Normal and Student's t distribution functions for regression inference."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from airledger.functions.sql import double_literal

# Coefficients of the rational approximations in Wichura (1988), algorithm AS 241, lowest power first:
# numerator and denominator for the centre, the tails and the far tails of the normal distribution.
_CENTRAL_COEFFICIENTS = (
    (
        3.387132872796366608,
        133.14166789178437745,
        1971.5909503065514427,
        13731.693765509461125,
        45921.953931549871457,
        67265.770927008700853,
        33430.575583588128105,
        2509.0809287301226727,
    ),
    (
        1.0,
        42.313330701600911252,
        687.1870074920579083,
        5394.1960214247511077,
        21213.794301586595867,
        39307.89580009271061,
        28729.085735721942674,
        5226.495278852854561,
    ),
)
_TAIL_COEFFICIENTS = (
    (
        1.42343711074968357734,
        4.6303378461565452959,
        5.7694972214606914055,
        3.64784832476320460504,
        1.27045825245236838258,
        0.24178072517745061177,
        0.0227238449892691845833,
        7.7454501427834140764e-4,
    ),
    (
        1.0,
        2.05319162663775882187,
        1.6763848301838038494,
        0.68976733498510000455,
        0.14810397642748007459,
        0.0151986665636164571966,
        5.475938084995344946e-4,
        1.05075007164441684324e-9,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        6.6579046435011037772,
        5.4637849111641143699,
        1.7848265399172913358,
        0.29656057182850489123,
        0.026532189526576123093,
        0.0012426609473880784386,
        2.71155556874348757815e-5,
        2.01033439929228813265e-7,
    ),
    (
        1.0,
        0.59983220655588793769,
        0.13692988092273580531,
        0.0148753612908506148525,
        7.868691311456132591e-4,
        1.8463183175100546818e-5,
        1.4215117583164458887e-7,
        2.04426310338993978564e-15,
    ),
)


def _polynomial(coefficients: Sequence[float], x: str) -> str:
    constant, *higher_order = coefficients
    return (
        f"({double_literal(constant)} + {x} * {_polynomial(higher_order, x)})"
        if higher_order
        else double_literal(constant)
    )


def _rational(coefficients: Sequence[Sequence[float]], x: str) -> str:
    numerator, denominator = coefficients
    return f"({_polynomial(numerator, x)} / {_polynomial(denominator, x)})"


def with_normal_quantile(df: DataFrame, probability: str, output_col: str) -> DataFrame:
    """Add the standard normal quantile of ``probability``, which must be strictly between 0 and 1."""
    quantile = f"""CASE
        WHEN abs(_offset) <= 0.425D THEN _offset * {_rational(_CENTRAL_COEFFICIENTS, "_room")}
        WHEN _depth <= 5 THEN signum(_offset) * {_rational(_TAIL_COEFFICIENTS, "(_depth - 1.6D)")}
        ELSE signum(_offset) * {_rational(_FAR_TAIL_COEFFICIENTS, "(_depth - 5)")}
    END"""
    return (
        df.selectExpr("*", f"{probability} AS _p", f"{probability} - 0.5D AS _offset")
        .selectExpr(
            "*",
            "0.180625D - _offset * _offset AS _room",
            "sqrt(-ln(least(_p, 1 - _p))) AS _depth",
        )
        .selectExpr(*df.columns, f"{quantile} AS {output_col}")
    )


_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(64)


def _integrate_cosine_power(start: float, power: int) -> float:
    """Integrate cos(x) ** power from ``start`` to pi / 2 using Gauss-Legendre quadrature."""
    end = min(math.pi / 2, start + 10 / math.sqrt(power + 1))
    angles = start + (end - start) * (_NODES + 1) / 2
    return (
        (end - start)
        / 2
        * float(_WEIGHTS @ np.exp(-power / 2 * np.log1p(np.tan(angles) ** 2)))
    )


def student_p_value(t_value: float, degrees_of_freedom: int) -> float:
    """Return the two-sided p-value under Student's t distribution.

    Substituting t = sqrt(df) * tan(x) makes the density a power of cos(x). Unlike the usual gamma
    function formulation, this stays accurate with billions of degrees of freedom.
    """
    angle = math.atan(abs(t_value) / math.sqrt(degrees_of_freedom))
    return _integrate_cosine_power(
        angle, degrees_of_freedom - 1
    ) / _integrate_cosine_power(0.0, degrees_of_freedom - 1)


def student_critical_value(confidence: float, degrees_of_freedom: int) -> float:
    """Find the two-sided critical value of Student's t at the given ``confidence`` level by bisection."""
    if not 0 < confidence < 1:
        raise ValueError("confidence must lie strictly between 0 and 1")
    low, high = 0.0, 1 / (1 - confidence)
    while high - low > 1e-14 * high:
        middle = (low + high) / 2
        if student_p_value(middle, degrees_of_freedom) > 1 - confidence:
            low = middle
        else:
            high = middle
    return high
