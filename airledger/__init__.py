"""Flight operations analytics on Spark: ingestion, KPIs, quality checks, delay models and forecasts."""

__version__ = "0.1.0"
