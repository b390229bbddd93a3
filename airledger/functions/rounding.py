"""Rounding modes for KPI tables and reports.

KPI tables use floating-point half-even rounding and return 0.0 on division by zero. Reports use exact decimal
half-up rounding (ties away from zero) and return null. The modes differ on ties, so they are not interchangeable.
"""


def _round_half_even(value: str) -> str:
    # Small negative values round to -0.0; adding zero normalizes that to 0.0.
    return f"coalesce(rint({value} * 100) / 100 + 0D, 0D)"


def kpi_ratio(numerator: str, denominator: str) -> str:
    """Return the ratio rounded half-even to two decimal places, or 0.0 if the denominator is zero."""
    return _round_half_even(f"try_divide(double({numerator}), {denominator})")


def kpi_percent(numerator: str, denominator: str) -> str:
    """Return the percentage rounded half-even to two decimal places, or 0.0 if the denominator is zero."""
    return _round_half_even(f"(try_divide(double({numerator}), {denominator}) * 100)")


def _decimal_quotient(numerator: str, count: str) -> str:
    return f"try_divide(CAST({numerator} AS decimal(23, 4)), CAST({count} AS decimal(19, 0)))"


def exact_ratio(numerator: str, count: str) -> str:
    """Return the exact ratio rounded half-up to two decimal places, or null if the count is zero."""
    return f"double(round({_decimal_quotient(numerator, count)}, 2))"


def exact_percent(numerator: str, count: str) -> str:
    """Return the exact percentage rounded half-up to two decimal places, or null if the count is zero."""
    return f"double(round({_decimal_quotient(numerator, count)}, 4) * 100)"
