"""Monthly traffic forecasts for any number of series at once.

``series.build_histories`` aggregates long-format data into one row per series, with its monthly values in an
array. A forecaster adds the ``yhat`` and ``sd`` arrays, and ``series.explode_forecasts`` converts them back to
long format with dates and prediction intervals. ``evaluation`` compares forecasts with actuals.
"""
