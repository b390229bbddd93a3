"""Run the streaming jobs until all flight reports in a data directory have been processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airledger.queries.sql_parts import (
    DAILY_KPIS,
    FLIGHT_COLUMNS,
    KEY_COLUMNS,
    MONTHLY_KPIS,
    LATEST_REPORTS,
    enriched_flights_sql,
    all_not_null,
    kpi_table_sql,
)
from airledger.queries.workspace import create_scratch_lake
from airledger.sources.dataset import read_table, get_table_glob
from airledger.sources.lake import Table
from airledger.streaming import corrected_kpis, daily, reports
from airledger.streaming.runner import read_reports


def _run_stream_and_read(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    output_table: Table,
    *lookups: str,
) -> DataFrame:
    lake = create_scratch_lake(spark)
    stream = read_reports(spark, get_table_glob(spark, data_dir, "flight_batches"))
    job(
        lake, stream, *(read_table(spark, data_dir, lookup) for lookup in lookups)
    ).awaitTermination()
    return lake.read(output_table)


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPIs from the report stream."""
    return _run_stream_and_read(
        spark, data_dir, daily.track_daily_kpis, daily.DAILY_KPIS
    )


REPORTED_DAILY_SQL = kpi_table_sql("flight_batches", "year, month, day", DAILY_KPIS)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete keys, unmatched lookup codes and late-arriving reports by received date."""
    return _run_stream_and_read(
        spark,
        data_dir,
        daily.monitor_quality,
        daily.REPORT_QUALITY,
        "airlines",
        "airports",
    )


REPORT_QUALITY_SQL = f"""
SELECT received_date, count(*) AS records, count(*) FILTER (NOT ({all_not_null(KEY_COLUMNS)})) AS incomplete_keys,
       count(airline) FILTER (airline NOT IN (SELECT iata_code FROM airlines)) AS unlisted_airlines,
       count(*) FILTER (origin_airport NOT IN (SELECT iata_code FROM airports)
                        OR destination_airport NOT IN (SELECT iata_code FROM airports)) AS unlisted_airports,
       count(*) FILTER (received_date - try(make_date(year, month, day)) > 7) AS late_records
FROM (SELECT *, make_timestamp(epoch_us(received_at))::DATE AS received_date FROM flight_batches)
GROUP BY received_date"""


def stream_gold_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each streamed report with airline and airport names."""
    return _run_stream_and_read(
        spark,
        data_dir,
        reports.enrich_reports,
        reports.ENRICHED_REPORTS,
        "airlines",
        "airports",
    )


ENRICHED_REPORTS_SQL = enriched_flights_sql("flight_batches", leading="record_id,")


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed reports that were resent with identical flight data."""
    return _run_stream_and_read(
        spark, data_dir, reports.deduplicate_reports, reports.DISTINCT_REPORTS
    )


DISTINCT_REPORTS_SQL = f"SELECT DISTINCT {FLIGHT_COLUMNS} FROM flight_batches"


def stream_worst_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed reports with the maximum arrival delay for each airline."""
    return _run_stream_and_read(
        spark, data_dir, reports.track_worst_arrivals, reports.WORST_ARRIVALS
    )


WORST_REPORTED_ARRIVALS_SQL = """
SELECT record_id, airline, flight_number, origin_airport, destination_airport, arrival_delay FROM flight_batches
QUALIFY arrival_delay = max(arrival_delay) OVER (PARTITION BY airline)"""


def stream_corrected_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly airline KPIs from the stream, with corrections replacing earlier reports."""
    return _run_stream_and_read(
        spark,
        data_dir,
        corrected_kpis.track_corrected_kpis,
        corrected_kpis.CORRECTED_KPIS,
    )


CORRECTED_KPIS_SQL = kpi_table_sql(LATEST_REPORTS, "year, month, airline", MONTHLY_KPIS)
