import datetime
import math
from decimal import ROUND_HALF_UP, Decimal
from statistics import NormalDist

import numpy as np
import pytest
from airledger.functions import distributions, flights, rounding
from airledger.functions.sql import text
from tests.support import collect_sorted_rows, table


def evaluate_expression(spark, expression, values, data_type):
    df = table(spark, {"position": "int", "x": data_type}, enumerate(values))
    return [
        value for _, value in collect_sorted_rows(df.selectExpr("position", expression))
    ]


def test_kpi_ratio_rounds_like_numpy_on_every_tie(spark):
    numerators = range(-2000, 2000)
    assert evaluate_expression(
        spark, rounding.kpi_ratio("x", "200"), numerators, "bigint"
    ) == [np.round(x / 200, 2) for x in numerators]


def test_exact_percent_rounds_halves_away_from_zero(spark):
    numerators = range(-2000, 2000)
    assert evaluate_expression(
        spark, rounding.exact_percent("x", "20000"), numerators, "bigint"
    ) == [
        float((Decimal(x) / 200).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for x in numerators
    ]


def test_division_by_zero_returns_zero_in_kpis_and_null_in_reports(spark):
    assert evaluate_expression(
        spark, rounding.kpi_percent("3", "x"), [0], "bigint"
    ) == [0.0]
    assert evaluate_expression(
        spark, rounding.exact_ratio("3", "x"), [0], "bigint"
    ) == [None]


def test_kpi_ratio_has_no_negative_zero(spark):
    [zero] = evaluate_expression(spark, rounding.kpi_ratio("-1", "x"), [1000], "bigint")
    assert math.copysign(1, zero) == 1


def test_text_literals_escape_quotes_and_backslashes(spark):
    value = 'it\'s a \\d "test"'
    assert spark.sql(f"SELECT {text(value)}").first()[0] == value


def test_invalid_dates_are_null(spark):
    assert evaluate_expression(
        spark, flights.valid_date("2015", "2", "x"), [28, 30, None], "smallint"
    ) == [datetime.date(2015, 2, 28), None, None]
    assert evaluate_expression(
        spark, flights.month_start("2015", "x"), [12, 13], "smallint"
    ) == [datetime.date(2015, 12, 1), None]


def test_normal_quantile_is_accurate_in_extreme_tails(spark):
    probabilities = [
        1e-300,
        1e-15,
        1e-11,
        1e-6,
        *np.linspace(0.001, 0.999, 999),
        1 - 1e-13,
    ]
    quantiles_df = distributions.with_normal_quantile(
        table(spark, {"p": "double"}, zip(probabilities)), "p", "z"
    )
    assert [z for _, z in sorted(quantiles_df.collect())] == pytest.approx(
        [NormalDist().inv_cdf(p) for p in probabilities], rel=1e-13, abs=1e-15
    )


@pytest.mark.parametrize("t", [0.0, 0.3, -2.0, 40.0])
def test_student_p_value_matches_closed_forms(t):
    assert distributions.student_p_value(t, 1) == pytest.approx(
        1 - 2 * math.atan(abs(t)) / math.pi, rel=1e-10
    )
    assert distributions.student_p_value(t, 2) == pytest.approx(
        1 - abs(t) / math.sqrt(2 + t * t), rel=1e-10
    )
    assert distributions.student_p_value(t, 10**13) == pytest.approx(
        math.erfc(abs(t) / math.sqrt(2)), rel=1e-9
    )


@pytest.mark.parametrize(
    ("degrees_of_freedom", "expected"),
    [
        (1, 12.7062047362),
        (5, 2.5705818356),
        (30, 2.0422724563),
        (1000, 1.9623390808),
        (10**12, 1.9599639845),
    ],
)
def test_student_critical_values_match_reference_tables(degrees_of_freedom, expected):
    assert distributions.student_critical_value(
        0.95, degrees_of_freedom
    ) == pytest.approx(expected, rel=1e-9)
