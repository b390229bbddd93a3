"""Propagate late-arriving reports and corrections through Bronze, Silver and Gold, rebuilding only affected months.

Bronze flights and Gold are partitioned by month, Bronze tracks each report's version, and Silver stores its
additive state per month. A lake built without this layout is migrated on its first update.
"""

import json
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from airledger.functions.flights import CANCELLED, DELAYED
from airledger.functions.sql import aliased_columns, text
from airledger.operators import kpis
from airledger.operators.combining import union_all
from airledger.operators.corrections import (
    HAS_FLIGHT_KEY,
    MERGED_COLUMNS,
    to_merge_target,
)
from airledger.operators.quality import require_columns
from airledger.plans import bronze, corrections, gold, layers, silver
from airledger.runtime import concurrent_output_writers
from airledger.schemas import REPORTS
from airledger.sources import files
from airledger.sources.lake import Lake, Partition, Table

FLIGHTS = replace(bronze.FLIGHTS, columns=MERGED_COLUMNS, partition_by=("month",))
GOLD = gold.FLIGHTS_BY_MONTH
STATE = Table(
    silver.LAYER,
    "kpi_state_by_month",
    {"flight_month": "smallint", **kpis.STATE_KEYS, **kpis.MEASURE_COLUMNS},
    partition_by=("flight_month",),
)

# Sentinel for the stale-months marker: Silver and Gold need a full refresh from Bronze.
_ALL_MONTHS = None


def _read_stale_months(lake: Lake) -> list[Partition] | None:
    marker = json.loads(
        files.read_marker(lake.spark, f"{lake.work_path(FLIGHTS)}/stale") or "null"
    )
    return _ALL_MONTHS if marker is _ALL_MONTHS else list(map(tuple, marker))


def _save_stale_months(lake: Lake, months: Sequence[Partition] | None) -> None:
    files.write_marker(
        lake.spark, f"{lake.work_path(FLIGHTS)}/stale", json.dumps(months)
    )


def _refresh_silver(lake: Lake, months: Sequence[Partition] | None) -> None:
    def compute_monthly_state(flights_df: DataFrame) -> DataFrame:
        return kpis.kpi_state(
            flights_df.selectExpr("*", "month AS flight_month"), by=["flight_month"]
        )

    if months is _ALL_MONTHS:
        lake.replace(STATE, compute_monthly_state(lake.read(FLIGHTS)))
        unchanged_predicate = "false"
    else:
        lake.replace_partitions(
            STATE, compute_monthly_state(lake.read_partitions(FLIGHTS, months)), months
        )
        unchanged_predicate = " AND ".join(
            [
                "true",
                *(f"month <> {month:d}" for (month,) in months if month is not None),
            ]
        )
    silver.publish(
        lake, kpis.merge_states(lake.read(STATE)), unchanged_days=unchanged_predicate
    )


def _refresh_gold(lake: Lake, months: Sequence[Partition] | None) -> None:
    with concurrent_output_writers(lake.spark):
        if months is _ALL_MONTHS:
            lake.replace(GOLD, gold.enrich_with_names(lake, lake.read(FLIGHTS)))
        else:
            lake.replace_partitions(
                GOLD,
                gold.enrich_with_names(lake, lake.read_partitions(FLIGHTS, months)),
                months,
            )
    # Skip the full scan if the refreshed partitions alone pass validation. Row counts come from Parquet footers.
    if months is _ALL_MONTHS or not gold.has_name_coverage(
        lake.read_partitions(GOLD, months)
    ):
        gold.validate_gold(lake)
    layers.require_matching_row_counts(
        lake.read(GOLD).count(), lake.read(FLIGHTS).count()
    )


def load_flights(lake: Lake, flights_df: DataFrame) -> None:
    """Overwrite Bronze flights, partitioned by month, and mark all of Silver and Gold as stale."""
    _save_stale_months(lake, _ALL_MONTHS)
    corrections.initialize_target(lake, flights_df, FLIGHTS)


def refresh_stale_months(lake: Lake) -> None:
    """Rebuild and validate the stale months in Silver, then in Gold."""
    months = _read_stale_months(lake)
    _refresh_silver(lake, months)
    _refresh_gold(lake, months)
    _save_stale_months(lake, [])


def update_layers(lake: Lake, reports_df: DataFrame) -> None:
    """Upsert each flight's latest report into Bronze and refresh Silver and Gold to match a full rebuild.

    Affected months are marked stale before Bronze changes and cleared after Gold is validated. If a layer fails,
    downstream layers are skipped and the next run refreshes them, regardless of which reports it receives.
    """
    require_columns("the batch", reports_df.columns, REPORTS)
    lake.recover(FLIGHTS)
    if not all(map(lake.is_partitioned, (FLIGHTS, STATE, GOLD))):
        _save_stale_months(lake, _ALL_MONTHS)
    if not lake.is_partitioned(FLIGHTS):
        with concurrent_output_writers(lake.spark):
            lake.rewrite(
                FLIGHTS,
                FLIGHTS.clustered(to_merge_target(lake.read(bronze.FLIGHTS))),
                whole=True,
            )

    if (months := _read_stale_months(lake)) is not _ALL_MONTHS:
        months = list(
            {*months, *FLIGHTS.partitions_of(reports_df.filter(HAS_FLIGHT_KEY))}
        )
        _save_stale_months(lake, months)
    corrections.upsert_reports(lake, reports_df, FLIGHTS)
    refresh_stale_months(lake)


def monthly_totals(lake: Lake) -> DataFrame:
    """Return monthly counts of rows, delayed flights and cancelled flights from Bronze flights, Silver and Gold."""

    def compute_totals(table: Table) -> DataFrame:
        conditions = {"total_delayed": DELAYED, "total_cancelled": CANCELLED}
        agg_exprs = {
            name: f"sum({name})" if name in table.columns else f"count_if({condition})"
            for name, condition in conditions.items()
        }
        keys = {
            "table_name": text(table.name),
            "month": "month" if "month" in table.columns else "smallint(NULL)",
        }
        return (
            lake.read(table)
            .groupBy(*aliased_columns(keys))
            .agg(*aliased_columns({"row_count": "count(*)", **agg_exprs}))
        )

    return union_all(map(compute_totals, (FLIGHTS, *silver.TABLES.values(), GOLD)))
