"""Grouped least-squares regressions: one model per route, and one per held-out month."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from airledger.functions.sql import aliased_columns
from airledger.regression.ols import Fit, build_gram_matrix, gram_sums_expr
from airledger.regression.population import (
    KNOWN_AT_DEPARTURE,
    TARGET,
    select_complete_cases,
)
from airledger.runtime import create_small_df
from airledger.schemas import ROUTE_COLUMNS


def fit_per_route(flights: DataFrame, min_flights: int = 20) -> DataFrame:
    """Regress arrival delay on departure delay for each directed route.

    Each fit is computed from five sums, so one aggregation covers all routes and memory per route does not
    depend on its number of flights.
    """
    aggregations = {
        "n": "count(*)",
        "varies": "min(x) < max(x)",
        "target_varies": "min(y) < max(y)",
        **{
            f"s{term.replace(' * ', '')}": f"sum({term})"
            for term in ("x", "y", "x * x", "x * y", "y * y")
        },
    }
    return (
        select_complete_cases(flights, (*ROUTE_COLUMNS, "departure_delay", TARGET))
        .toDF(*ROUTE_COLUMNS, "x", "y")
        .groupBy(*ROUTE_COLUMNS)
        .agg(*aliased_columns(aggregations))
        .filter(f"n >= {min_flights:d} AND varies")
        .selectExpr(
            "*",
            "n * sxx - sx * sx AS xx",
            "n * sxy - sx * sy AS xy",
            "n * syy - sy * sy AS yy",
        )
        .selectExpr(
            "*",
            "try_divide(xy, xx) AS slope",
            "greatest(yy - try_divide(xy, xx) * xy, 0) AS unexplained",
        )
        .selectExpr(
            *ROUTE_COLUMNS,
            "n",
            "(sy - slope * sx) / n AS intercept",
            "slope",
            "if(target_varies, 1 - try_divide(unexplained, yy), NULL) AS r2",
            "sqrt(unexplained) / n AS rmse",
        )
    )


def cross_validate_by_month(flights: DataFrame) -> DataFrame:
    """Return leave-one-month-out cross-validation errors, using only the predictors known at departure.

    Two passes cover all folds. The first computes each month's Gram matrix, which is subtracted from the total
    to get that fold's training matrix. The second scores every flight with the model that held out its month.
    """
    complete_df = select_complete_cases(flights, ("month", *KNOWN_AT_DEPARTURE, TARGET))
    # Month is a smallint, which bounds the size of both the collected sums and the broadcast models.
    monthly_sums = (
        complete_df.groupBy("month")
        .agg(expr(gram_sums_expr([*KNOWN_AT_DEPARTURE, TARGET])))
        .collect()
    )
    gram_by_month = {
        month: build_gram_matrix(gram_sums) for month, gram_sums in monthly_sums
    }
    total_gram = sum(gram_by_month.values())

    def fit_excluding_month(month: int) -> tuple:
        training_gram = total_gram - gram_by_month[month]
        model = Fit.solve(training_gram, TARGET, KNOWN_AT_DEPARTURE)
        if not model.is_unique:
            return month, model.n, None, None
        return (
            month,
            model.n,
            model.coefficients.tolist(),
            float(training_gram[0, -1] / model.n),
        )

    schema = "month smallint, n_train bigint, b array<double>, mean double"
    models_df = create_small_df(
        flights.sparkSession, map(fit_excluding_month, gram_by_month), schema
    )
    prediction_expr = " + ".join(
        f"b[{index}] * {term}" for index, term in enumerate(("1", *KNOWN_AT_DEPARTURE))
    )
    metrics = {
        "n_test": "count(*)",
        "rmse": "sqrt(avg(error * error))",
        "mae": "avg(abs(error))",
        "baseline_rmse": "sqrt(avg(baseline_error * baseline_error))",
    }
    return (
        complete_df.join(broadcast(models_df), "month")
        .selectExpr(
            "month",
            "n_train",
            f"{TARGET} - ({prediction_expr}) AS error",
            f"{TARGET} - mean AS baseline_error",
        )
        .groupBy("month", "n_train")
        .agg(*aliased_columns(metrics))
    )
