"""Forecast monthly flight counts with three automatically selected models, nationally or for multiple series."""

import logging

from pyspark.sql import DataFrame

from airledger.forecasting import evaluation
from airledger.forecasting.series import Horizon, national_series
from airledger.plans import silver
from airledger.runtime import checkpoint
from airledger.sources.lake import Lake

log = logging.getLogger(__name__)

LAYER = "models"


def run_traffic_forecast(
    lake: Lake, horizon: Horizon = Horizon()
) -> dict[str, DataFrame]:
    """Forecast national traffic, evaluate on the holdout set, then save and return the results keyed by name.

    ``traffic_forecast`` has one row per model and month. ``traffic_forecast_wide`` has one row per month with three
    columns per model. ``traffic_models`` has each model's selected specification and holdout MAE. The monthly
    Silver table has no year column, so the cutoff year is assumed.
    """
    series_df = national_series(lake.read(silver.MONTHLY), horizon.cutoff.year)
    forecast_df = checkpoint(evaluation.compare_selected_models(series_df, horizon))
    results = {
        "traffic_forecast": forecast_df.drop("unique_id", "form"),
        "traffic_forecast_wide": evaluation.to_wide_format(forecast_df, horizon),
        "traffic_models": forecast_df.filter("step = 1").select(
            "model", "form", "mae", "best"
        ),
    }
    saved_results = lake.save_results(LAYER, results)
    for row in saved_results["traffic_models"].take(len(evaluation.SELECTED_MODELS)):
        log.info("%s selected %s; holdout MAE %.1f", row.model, row.form, row.mae)
    return saved_results


def run_series_forecast(
    lake: Lake, series_df: DataFrame, horizon: Horizon = Horizon()
) -> DataFrame:
    """Forecast each series in a long-format table with all three models, then save and return ``series_forecast``."""
    forecast_df = evaluation.compare_selected_models(series_df, horizon)
    return lake.save_results(LAYER, {"series_forecast": forecast_df})["series_forecast"]
