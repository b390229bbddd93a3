"""Run all three layers end to end and reconcile them using control totals."""

import logging

from pyspark.sql import DataFrame

from airledger.errors import ValidationError
from airledger.functions.flights import CANCELLED
from airledger.functions.sql import aliased_columns, text
from airledger.operators.combining import union_all
from airledger.plans import bronze, gold, silver
from airledger.runtime import checkpoint
from airledger.sources.lake import Lake, Table

log = logging.getLogger(__name__)

LAYERS = (bronze.LAYER, silver.LAYER, gold.LAYER)
TABLES = (*bronze.TABLES.values(), *silver.TABLES.values(), gold.FLIGHTS)


def require_matching_row_counts(gold_count: int, bronze_count: int) -> None:
    """Raise ``ValidationError`` if the row counts of Gold and Bronze flights differ."""
    if gold_count != bronze_count:
        raise ValidationError(
            f"Gold has {gold_count} rows but Bronze has {bronze_count} flights"
        )


def run_all_layers(lake: Lake, source_dir: str) -> DataFrame:
    """Build Bronze, Silver and Gold in order from the CSV files, and return the control totals.

    If a layer fails, downstream layers are skipped. Each layer overwrites its output, so a failed run is safe
    to retry.
    """
    for layer in LAYERS:
        lake.create_namespace(layer)
    bronze_counts = {
        size.table: size.rows for size in bronze.run_bronze(lake, source_dir)
    }
    silver.run_silver(lake)
    require_matching_row_counts(
        gold.run_gold(lake).size.rows, bronze_counts[lake.identifier(bronze.FLIGHTS)]
    )
    for layer in LAYERS:
        log.info("%s: %s", lake.namespace(layer), ", ".join(lake.list_tables(layer)))
    return checkpoint(compute_control_totals(lake))


def _cancelled_count_expr(table: Table) -> str:
    if "cancelled" in table.columns:
        return f"count_if({CANCELLED})"
    return (
        "sum(total_cancelled)"
        if "total_cancelled" in table.columns
        else "CAST(NULL AS bigint)"
    )


def compute_control_totals(lake: Lake) -> DataFrame:
    """Read each layer's tables and return their row, column and cancelled flight counts."""
    return union_all(
        lake.read(table).selectExpr(
            f"{text(table.layer)} AS layer",
            f"{text(table.name)} AS table_name",
            "count(*) AS row_count",
            f"{len(lake.stored_columns(table))} AS column_count",
            f"{_cancelled_count_expr(table)} AS cancelled_flights",
        )
        for table in TABLES
    )


def reconcile(lake: Lake) -> DataFrame:
    """Return monthly flight counts per layer, and the number Silver excludes due to a null key or flight number."""
    metrics = {
        "bronze_rows": (bronze.FLIGHTS, "1L"),
        "gold_rows": (gold.FLIGHTS, "1L"),
        "daily_flights": (silver.DAILY, "total_flights"),
        "monthly_flights": (silver.MONTHLY, "total_flights"),
    }
    metric_dfs = (
        lake.read(table).selectExpr("month", f"{expr} AS {name}")
        for name, (table, expr) in metrics.items()
    )
    return (
        union_all(metric_dfs)
        .groupBy("month")
        .agg(*aliased_columns({name: f"coalesce(sum({name}), 0)" for name in metrics}))
        .selectExpr(
            "*",
            "bronze_rows - daily_flights AS daily_gap",
            "bronze_rows - monthly_flights AS monthly_gap",
        )
    )
