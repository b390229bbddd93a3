"""The standard analysis report: row counts and eight queries, each saved to its own table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from airledger.operators import analysis
from airledger.operators.quality import row_counts
from airledger.plans import bronze, silver
from airledger.sources.lake import Lake

LAYER = "reports"


def run_analysis_report(
    lake: Lake, sources: Mapping[str, DataFrame] | None = None
) -> dict[str, DataFrame]:
    """Run all report queries, save the results and return them by name.

    ``sources`` holds ``flights``, ``airlines`` and ``airports``. They default to Bronze, but can also
    come from the relational copy. The monthly trend is read from Silver.
    """
    sources = sources or {
        name: lake.read(table) for name, table in bronze.TABLES.items()
    }
    flights = sources["flights"]
    results = {
        "row_counts": row_counts(sources),
        "top_routes": analysis.top_routes(flights),
        "top_cancelling_airlines": analysis.top_cancelling_airlines(flights),
        "cancellations_by_reason": analysis.cancellations_by_reason(flights),
        "monthly_departure_delay": analysis.monthly_departure_delay(flights),
        "top_weather_airports": analysis.top_weather_airports(flights),
        "worst_arrival_per_airline": analysis.worst_arrival_per_airline(flights),
        "month_over_month": analysis.month_over_month(lake.read(silver.MONTHLY)),
        "first_departures": analysis.first_departures(flights),
    }
    return lake.save_results(LAYER, results)
