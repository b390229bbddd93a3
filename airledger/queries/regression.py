"""Regression and classification queries for arrival delay."""

from pyspark.sql import DataFrame, SparkSession

from airledger.operators.ordering import SCHEDULE_ORDER
from airledger.plans import delay_regression, gold
from airledger.queries.sql_parts import csv_text, csv_values, all_not_null
from airledger.queries.workspace import create_scratch_lake
from airledger.regression import (
    classifier,
    diagnostics,
    ols,
    population,
    robust,
    segments,
)
from airledger.regression.population import (
    KNOWN_AT_DEPARTURE,
    MODEL_COLUMNS,
    PREDICTORS,
    TARGET,
    select_complete_cases,
)
from airledger.sources.dataset import read_table

_MODEL_COLUMNS = ", ".join(MODEL_COLUMNS)


def _fit_delay_model(
    spark: SparkSession, data_dir: str, extra_columns: tuple[str, ...] = ()
) -> tuple[DataFrame, ols.Fit]:
    training_df = select_complete_cases(
        read_table(spark, data_dir, "flights"), keep=extra_columns
    )
    return training_df, ols.fit(training_df, TARGET, PREDICTORS)


def regression_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model columns for flights that arrived, and flag complete cases."""
    return population.select_population(read_table(spark, data_dir, "flights"))


REGRESSION_POPULATION_SQL = f"""
SELECT {_MODEL_COLUMNS}, air_system_delay IS NOT NULL AS has_causes, {all_not_null(_MODEL_COLUMNS)} AS complete
FROM flights WHERE cancelled = 0 AND arrival_delay IS NOT NULL"""


def coerce_regression_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw flight files into numeric model input, keeping only complete cases."""
    return population.parse_complete_cases(read_table(spark, data_dir, "flights_csv"))


_NUMERIC_COLUMNS = dict.fromkeys(("cancelled", *MODEL_COLUMNS), "double")
COERCED_INPUT_SQL = f"""
SELECT {_MODEL_COLUMNS} FROM (SELECT {csv_values(_NUMERIC_COLUMNS)} FROM {csv_text("flights_csv", _NUMERIC_COLUMNS)})
WHERE cancelled = 0 AND {all_not_null(_MODEL_COLUMNS)}"""


def sample_exact(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a uniform sample of 100,000 complete cases and flag 5,000 of them for inspection."""
    return population.sample_complete_cases(
        read_table(spark, data_dir, "flights"), seed=seed
    )


def run_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold, fit and save the delay model, and return its coefficients and fit metrics."""
    lake = create_scratch_lake(spark, data_dir)
    gold.build_gold(lake)
    coefficients = delay_regression.run_delay_regression(lake)["delay_coefficients"]
    return coefficients.select("term", "coefficient", "n", "r2", "rmse")


def ols_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standard errors, t-tests and 95% confidence intervals for the delay model's coefficients."""
    _, model = _fit_delay_model(spark, data_dir)
    return (
        ols.summary(spark, model)
        .filter("std_error IS NOT NULL")
        .drop("n", "r2", "rmse")
    )


def ols_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted arrival delay and residual for each flight in the training data."""
    training_df, model = _fit_delay_model(spark, data_dir)
    return ols.predict(training_df, model).filter(str(model.has_residuals))


def ols_scatter(
    spark: SparkSession, data_dir: str, points: int = 5_000, seed: int = 0
) -> DataFrame:
    """Uniformly sample actual delays, predictions and residuals for plotting; the fit uses all complete cases."""
    _, model = _fit_delay_model(spark, data_dir)
    sample_df = population.sample_complete_cases(
        read_table(spark, data_dir, "flights"), size=points, seed=seed
    )
    return ols.predict(sample_df, model).select(TARGET, "prediction", "residual")


def ols_fit_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the training data's actual delays and residuals by 15-minute prediction band, with the delay range."""
    return diagnostics.summarize_prediction_bands(*_fit_delay_model(spark, data_dir))


def ols_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay model's goodness of fit, residual normality and conditioning."""
    return diagnostics.build_fit_report(*_fit_delay_model(spark, data_dir))


def ols_durbin_watson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Durbin-Watson statistic for residual autocorrelation in schedule order."""
    return diagnostics.durbin_watson(
        *_fit_delay_model(spark, data_dir, SCHEDULE_ORDER),
        (*SCHEDULE_ORDER, *MODEL_COLUMNS),
    )


def residual_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Q-Q table pairing each residual with the theoretical normal quantile for its rank."""
    return diagnostics.build_qq_table(*_fit_delay_model(spark, data_dir))


def approx_residual_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a normal Q-Q table from 999 approximate residual quantiles, small enough to plot."""
    return diagnostics.build_approx_qq_table(*_fit_delay_model(spark, data_dir))


def predictor_collinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure multicollinearity among the predictors and their correlation with arrival delay."""
    return diagnostics.compute_collinearity(
        select_complete_cases(read_table(spark, data_dir, "flights")),
        TARGET,
        PREDICTORS,
    )


def ols_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of arrival delay on departure delay for each route."""
    return segments.fit_per_route(read_table(spark, data_dir, "flights"))


ROUTE_FITS_SQL = f"""
WITH points AS (
    SELECT origin_airport, destination_airport, departure_delay AS x, arrival_delay AS y FROM flights
    WHERE cancelled = 0 AND {all_not_null("origin_airport, destination_airport, departure_delay, arrival_delay")}
), fits AS (
    SELECT origin_airport, destination_airport, count(*) AS n, regr_intercept(y, x) AS intercept,
           regr_slope(y, x) AS slope
    FROM points GROUP BY ALL HAVING count(*) >= 20 AND count(DISTINCT x) > 1
)
SELECT origin_airport, destination_airport, n, intercept, slope,
       1 - avg(pow(y - intercept - slope * x, 2)) / nullif(var_pop(y), 0) AS r2,
       sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse
FROM fits JOIN points USING (origin_airport, destination_airport) GROUP BY ALL"""


def ols_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-sample error by month for a model that uses only predictors known at departure."""
    return segments.cross_validate_by_month(read_table(spark, data_dir, "flights"))


def robust_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress arrival delay on departure delay and distance, using Huber loss to limit the influence of outliers."""
    training_df = select_complete_cases(
        read_table(spark, data_dir, "flights"), (TARGET, *KNOWN_AT_DEPARTURE)
    )
    return robust.fit_huber(training_df, TARGET, KNOWN_AT_DEPARTURE)


def late_arrival_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on January to September and predict late-arrival probabilities for flights from October onward."""
    return classifier.score_later_months(read_table(spark, data_dir, "flights"))
