"""Streaming aggregations that maintain tables with one row per day.

Spark keeps the running totals in state and emits the days updated by each micro-batch. The state is only one row
per day, so no watermark is needed and late reports are always counted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airledger.functions.flights import utc_date, valid_date
from airledger.functions.sql import aliased_columns
from airledger.operators import kpis
from airledger.operators.corrections import HAS_FLIGHT_KEY
from airledger.operators.enrichment import flag_orphan_codes
from airledger.operators.quality import require_unique_codes
from airledger.plans import silver
from airledger.schemas import DATE_COLUMNS
from airledger.sources.lake import Lake, Table
from airledger.streaming.runner import SMALL_STATE_CONFIG, start

LATE_AFTER_DAYS = 7

_QUALITY_COUNTS = {
    "records": "count(*)",
    "incomplete_keys": f"count_if(NOT {HAS_FLIGHT_KEY})",
    "unlisted_airlines": "count_if(unlisted_airline)",
    "unlisted_airports": "count_if(unlisted_origin_airport OR unlisted_destination_airport)",
    "late_records": f"count_if(datediff(received_date, {valid_date(*DATE_COLUMNS)}) > {LATE_AFTER_DAYS})",
}

DAILY_KPIS = Table(
    silver.LAYER, "reported_daily", kpis.DAILY.columns, partition_by=("year",)
)
REPORT_QUALITY = Table(
    silver.LAYER,
    "report_quality",
    {"received_date": "date", **dict.fromkeys(_QUALITY_COUNTS, "bigint")},
)


def _start_upsert_stream(
    agg_df: DataFrame,
    lake: Lake,
    table: Table,
    key_columns: Sequence[str],
    every: str | None,
) -> StreamingQuery:
    writer = agg_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: lake.upsert(table, batch_df, key_columns)
    )
    return start(writer, lake, table, every, SMALL_STATE_CONFIG)


def track_daily_kpis(
    lake: Lake, reports: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``reported_daily``: daily KPIs over all reports, including duplicates and corrections."""
    return _start_upsert_stream(
        kpis.compute_kpis(reports, kpis.DAILY), lake, DAILY_KPIS, DATE_COLUMNS, every
    )


def monitor_quality(
    lake: Lake,
    reports: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``report_quality``: counts of incomplete keys, orphan codes and late reports per UTC date received."""
    require_unique_codes(airlines, airports)
    counts_df = (
        flag_orphan_codes(reports, airlines, airports)
        .selectExpr("*", f"{utc_date('received_at')} AS received_date")
        .groupBy("received_date")
        .agg(*aliased_columns(_QUALITY_COUNTS))
    )
    return _start_upsert_stream(
        counts_df, lake, REPORT_QUALITY, ["received_date"], every
    )
