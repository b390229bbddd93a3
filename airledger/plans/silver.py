"""Silver layer: KPI tables per day, per month and airline, and per origin airport."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from airledger.errors import MissingSourceError, ValidationError
from airledger.operators import kpis
from airledger.operators.quality import require_columns
from airledger.plans import bronze
from airledger.runtime import checkpoint, run_concurrently
from airledger.sources.lake import Lake, Table, TableSize

log = logging.getLogger(__name__)

LAYER = "silver"
DAILY = Table(LAYER, "flights_daily", kpis.DAILY.columns, partition_by=("month",))
MONTHLY = Table(LAYER, "flights_monthly", kpis.MONTHLY.columns)
BY_AIRPORT = Table(LAYER, "flights_by_airport", kpis.AIRPORT.columns)
TABLES = {kpis.DAILY: DAILY, kpis.MONTHLY: MONTHLY, kpis.AIRPORT: BY_AIRPORT}

# For multi-year lakes, where the same month in different years must not be overwritten or aggregated together.
TABLES_BY_YEAR = {
    kpis.DAILY: Table(
        LAYER,
        "flights_daily_by_year",
        kpis.DAILY.columns,
        partition_by=("year", "month"),
    ),
    kpis.MONTHLY_BY_YEAR: Table(
        LAYER, "flights_monthly_by_year", kpis.MONTHLY_BY_YEAR.columns
    ),
    kpis.AIRPORT: BY_AIRPORT,
}


@dataclass(frozen=True)
class SilverReport:
    """Input counts and output table sizes for a Silver run."""

    rows_read: int
    files_read: int
    tables: list[TableSize]


def publish(
    lake: Lake,
    state: DataFrame,
    tables: Mapping[kpis.Grain, Table] = TABLES,
    unchanged_days: str = "false",
) -> list[TableSize]:
    """Validate and write the KPI tables from ``state``, which is checkpointed to avoid recomputing it per table.

    Daily partitions matching the SQL predicate ``unchanged_days`` are not rewritten.
    """
    state = checkpoint(state)
    populated_grains = state.selectExpr("collect_set(grain)").first()[0]
    results = {
        table: kpis.compute_kpis_from_state(state, grain)
        for grain, table in tables.items()
    }
    for grain, table in tables.items():
        require_columns(table.name, results[table].columns, table.columns)
        if grain.name not in populated_grains:
            raise ValidationError(f"{table.name} would have no rows")
    results[tables[kpis.DAILY]] = results[tables[kpis.DAILY]].filter(
        f"NOT ({unchanged_days})"
    )
    lake.create_namespace(LAYER)

    def write_table(table: Table) -> TableSize:
        lake.replace_partitions(table, results[table])
        return lake.measure(table)

    return list(run_concurrently(lake.spark, write_table, results).values())


def run_silver(lake: Lake, by_year: bool = False) -> SilverReport:
    """Rebuild the three KPI tables from one scan of Bronze flights.

    The daily table retains month partitions no longer present in Bronze; the other two are fully overwritten.
    """
    flights_df = lake.read(bronze.FLIGHTS).selectExpr(*kpis.INPUT_COLUMNS)
    source = lake.identifier(bronze.FLIGHTS)
    files_read = len(flights_df.inputFiles())
    if not files_read:
        raise MissingSourceError(f"{source} has no files")
    require_columns(source, lake.stored_columns(bronze.FLIGHTS), kpis.INPUT_COLUMNS)
    rows_read = flights_df.count()
    if not rows_read:
        raise ValidationError(f"{source} has no rows")
    log.info("%s: reading %d rows from %d files", source, rows_read, files_read)
    tables = TABLES_BY_YEAR if by_year else TABLES
    return SilverReport(
        rows_read,
        files_read,
        publish(lake, kpis.kpi_state(flights_df, list(tables)), tables),
    )
