"""Upsert late-arriving reports and corrections into a flights table partitioned by month."""

from pyspark.sql import DataFrame

from airledger.operators.corrections import (
    HAS_FLIGHT_KEY,
    MERGED_COLUMNS,
    to_merge_target,
    get_upserts,
    apply_upserts,
)
from airledger.plans import bronze
from airledger.runtime import compact_partitions, concurrent_output_writers
from airledger.schemas import REPORTS
from airledger.sources.lake import Lake, Table

CURRENT_FLIGHTS = Table(
    bronze.LAYER, "current_flights", MERGED_COLUMNS, partition_by=("year", "month")
)
UNKEYED_REPORTS = Table(bronze.LAYER, "unkeyed_reports", REPORTS)


def initialize_target(
    lake: Lake, flights_df: DataFrame, table: Table = CURRENT_FLIGHTS
) -> None:
    """Initialize the merge target from ``flights_df``, overwriting any existing data."""
    with concurrent_output_writers(lake.spark):
        lake.replace(table, table.clustered(to_merge_target(flights_df)))


def upsert_reports(
    lake: Lake, reports_df: DataFrame, table: Table = CURRENT_FLIGHTS
) -> None:
    """Upsert reports into the table in a single write, replacing only the month partitions that change.

    Reports with an incomplete flight key cannot be matched and go to ``unkeyed_reports``. The operation is
    idempotent: it is safe to retry after a failure or to replay an earlier batch.
    """
    lake.require(table)
    lake.recover(table)
    lake.create(UNKEYED_REPORTS)
    unkeyed_df = compact_partitions(reports_df.filter(f"NOT {HAS_FLIGHT_KEY}"))
    lake.append(
        UNKEYED_REPORTS,
        unkeyed_df.join(lake.read(UNKEYED_REPORTS), "record_id", "anti"),
    )

    keyed_df = reports_df.filter(HAS_FLIGHT_KEY)
    upserts_df = get_upserts(
        lake.read_partitions(table, table.partitions_of(keyed_df)), keyed_df
    )
    if partitions := table.partitions_of(upserts_df):
        lake.swap_partitions(
            table,
            apply_upserts(lake.read_partitions(table, partitions), upserts_df),
            partitions,
        )
