"""Traffic forecasts trained through September 2015, with a nine-month horizon and 90% prediction intervals."""

from pyspark.sql import DataFrame, SparkSession

from airledger.forecasting import baselines, evaluation, series
from airledger.forecasting.arima import auto_arima
from airledger.forecasting.ets import auto_ets
from airledger.forecasting.selection import MIN_MONTHS
from airledger.forecasting.series import explode_forecasts
from airledger.forecasting.theta import auto_theta
from airledger.plans import traffic_forecast
from airledger.queries.analysis import build_monthly_kpi_lake
from airledger.sources.dataset import read_table


def _load_histories(
    spark: SparkSession, data_dir: str, min_months: int = 3
) -> DataFrame:
    return series.build_histories(
        read_table(spark, data_dir, "traffic_series"), min_months=min_months
    )


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly flight counts at the national, airline, origin and route levels."""
    return series.series_by_level(read_table(spark, data_dir, "flights"))


MONTHLY_SERIES_SQL = """
WITH members AS (
    SELECT month, unnest(['total', 'airline', 'origin', 'route']) AS level,
           unnest(['total_flights', airline, origin_airport, origin_airport || '>' || destination_airport]) AS unique_id
    FROM flights WHERE year = 2015 AND month BETWEEN 1 AND 12 AND airline IS NOT NULL AND flight_number IS NOT NULL
)
SELECT level, unique_id, make_date(2015, month, 1) AS ds, count(members.month)::DOUBLE AS y,
       if(month <= 9, 'train', 'test') AS split
FROM (SELECT *, unnest(range(1, 13)) AS month FROM (SELECT DISTINCT level, unique_id FROM members))
LEFT JOIN members USING (level, unique_id, month)
WHERE unique_id IS NOT NULL GROUP BY level, unique_id, month"""


def forecast_random_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series with a random walk model."""
    return explode_forecasts(
        baselines.random_walk(_load_histories(spark, data_dir)), details=["phase"]
    )


RANDOM_WALK_SQL = """
WITH months AS (
    SELECT unique_id, unnest(generate_series(min(ds), DATE '2015-09-01', INTERVAL 1 MONTH))::DATE AS ds
    FROM traffic_series GROUP BY unique_id
), changes AS (
    SELECT unique_id, ds, coalesce(y, 0) AS flights,
           flights - lag(flights) OVER (PARTITION BY unique_id ORDER BY ds) AS change
    FROM months LEFT JOIN (SELECT DISTINCT * FROM traffic_series) USING (unique_id, ds)
), steps AS (
    SELECT unique_id, arg_max(flights, ds) AS yhat, sqrt(avg(change * change)) AS s,
           unnest(range(1, 10))::INTEGER AS step
    FROM changes GROUP BY unique_id HAVING count(*) >= 3
)
SELECT unique_id, step, (DATE '2015-09-01' + to_months(step))::DATE AS ds, if(step <= 3, 'holdout', 'future') AS phase,
       yhat, yhat - 1.6448536270 * s * sqrt(step) AS lo_90, yhat + 1.6448536270 * s * sqrt(step) AS hi_90
FROM steps"""


def forecast_simple_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series with simple exponential smoothing, fitted to minimize SSE."""
    fits_df = baselines.simple_smoothing(_load_histories(spark, data_dir))
    return explode_forecasts(fits_df, details=["alpha", "initial_level", "sse"])


def forecast_standard_theta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series with the standard, non-seasonal Theta method."""
    return explode_forecasts(
        baselines.standard_theta(_load_histories(spark, data_dir)), details=["alpha"]
    )


def forecast_auto_ets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series with an automatically selected exponential smoothing (ETS) model."""
    return explode_forecasts(
        auto_ets(_load_histories(spark, data_dir, MIN_MONTHS)), details=["form"]
    )


def forecast_auto_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series with ARIMA, selecting the orders by stepwise search."""
    return explode_forecasts(
        auto_arima(_load_histories(spark, data_dir, MIN_MONTHS)), details=["form"]
    )


def forecast_auto_theta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series with its best Theta variant, applying seasonal adjustment if seasonality is detected."""
    return explode_forecasts(
        auto_theta(_load_histories(spark, data_dir, MIN_MONTHS)),
        details=["seasonal", "form"],
    )


def forecast_selected_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series with all three automatic models, report holdout errors and flag the best model."""
    return evaluation.compare_selected_models(
        read_table(spark, data_dir, "traffic_series")
    )


def forecast_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout MAE of the three baseline models for each series and flag the best model."""
    return evaluation.compare_baselines(_load_histories(spark, data_dir)).select(
        "series_key.*", "model", "mae", "best"
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the three baseline models over twelve rolling cutoffs and return errors per series and step."""
    return evaluation.backtest(_load_histories(spark, data_dir))


def route_traffic_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast January to June 2016 for each airline and route, using the best baseline model for each."""
    return evaluation.forecast_routes(read_table(spark, data_dir, "flights"))


def run_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast national traffic from Silver with the three automatic models, then save and return the result."""
    return traffic_forecast.run_traffic_forecast(
        build_monthly_kpi_lake(spark, data_dir)
    )["traffic_forecast"]
