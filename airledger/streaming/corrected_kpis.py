"""Monthly airline KPIs in which a correction supersedes the flight's earlier report.

A narrow table stores the latest report for each flight. Each micro-batch is merged into the affected month
partitions, and their KPIs are recomputed so that superseded reports no longer contribute. The cost of a batch
therefore depends only on those months, and replaying it after a failure is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airledger.operators import kpis
from airledger.operators.corrections import HAS_FLIGHT_KEY, VERSION, get_latest_reports
from airledger.plans import silver
from airledger.schemas import FLIGHT_KEY, REPORTS
from airledger.sources.lake import Lake, Table
from airledger.streaming.runner import start

_GRAIN = kpis.MONTHLY_BY_YEAR
_REPORT_COLUMNS = {
    name: REPORTS[name]
    for name in (*FLIGHT_KEY, *VERSION, "departure_delay", "arrival_delay", "cancelled")
}

LATEST_REPORTS = Table(
    silver.LAYER, "standing_reports", _REPORT_COLUMNS, ("year", "month")
)
CORRECTED_KPIS = Table(
    silver.LAYER, "corrected_monthly", _GRAIN.columns, ("year", "month")
)


def apply_batch(lake: Lake, reports: DataFrame) -> None:
    """Merge a micro-batch into the latest reports and recompute the KPIs of the affected months."""
    reports = reports.filter(HAS_FLIGHT_KEY).selectExpr(*_REPORT_COLUMNS)
    lake.recover(LATEST_REPORTS)
    if months := LATEST_REPORTS.partitions_of(reports):
        combined_df = lake.read_partitions(LATEST_REPORTS, months).unionByName(reports)
        lake.rewrite(
            LATEST_REPORTS,
            LATEST_REPORTS.clustered(get_latest_reports(combined_df)),
            months,
        )
        lake.replace_partitions(
            CORRECTED_KPIS,
            kpis.compute_kpis(lake.read_partitions(LATEST_REPORTS, months), _GRAIN),
            months,
        )


def track_corrected_kpis(
    lake: Lake, reports: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``corrected_monthly``: KPIs per year, month and airline, using each flight's latest report."""
    lake.create(LATEST_REPORTS)
    writer = reports.selectExpr(*_REPORT_COLUMNS).writeStream.foreachBatch(
        lambda batch_df, _: apply_batch(lake, batch_df)
    )
    return start(writer, lake, CORRECTED_KPIS, every)
