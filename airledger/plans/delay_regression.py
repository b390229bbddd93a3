"""Regress arrival delay on departure delay, distance and the five delay causes, using the full Gold table."""

import logging

from pyspark.sql import DataFrame

from airledger.plans import gold
from airledger.regression import ols
from airledger.regression.population import PREDICTORS, TARGET, select_complete_cases
from airledger.sources.lake import Lake

log = logging.getLogger(__name__)

LAYER = "models"


def run_delay_regression(lake: Lake) -> dict[str, DataFrame]:
    """Fit the model, save ``delay_coefficients`` and ``delay_predictions``, and return both keyed by name.

    The first holds each coefficient with its standard error, significance test and 95% confidence interval, plus
    goodness-of-fit metrics. The second holds a prediction and a residual for every training row.
    Both are empty if the fit has no unique solution.
    """
    training_df = select_complete_cases(lake.read(gold.FLIGHTS))
    fit = ols.fit(training_df, TARGET, PREDICTORS)
    log.info("%d complete rows remain for the regression", fit.n)
    if not fit.is_unique:
        log.warning("the predictors are linearly dependent, so there is no unique fit")
    results = {
        "delay_coefficients": ols.summary(lake.spark, fit),
        "delay_predictions": ols.predict(training_df, fit),
    }
    return lake.save_results(LAYER, results)
