"""Update Silver incrementally, by month partition or from stored additive state."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airledger.functions.sql import all_present
from airledger.operators import kpis
from airledger.operators.combining import union_all
from airledger.plans import silver
from airledger.schemas import DATE_COLUMNS
from airledger.sources.lake import Lake, Table, TableSize

log = logging.getLogger(__name__)

# State from the initial load has a null batch_no.
_STATE_COLUMNS = {"batch_no": "int", **kpis.STATE_KEYS, **kpis.MEASURE_COLUMNS}
STATE = Table(silver.LAYER, "kpi_state", _STATE_COLUMNS, partition_by=("batch_no",))


def refresh_daily(lake: Lake, existing_df: DataFrame, new_df: DataFrame) -> list[int]:
    """Recompute the daily KPIs for the months present in ``new_df`` and return those months.

    ``existing_df`` holds all previously loaded flights; only the affected months are read.
    """
    affected_months = sorted(
        new_df.filter(all_present(DATE_COLUMNS))
        .selectExpr("collect_set(month)")
        .first()[0]
    )
    if affected_months:
        combined_df = union_all(
            df.selectExpr(*kpis.INPUT_COLUMNS) for df in (existing_df, new_df)
        )
        lake.replace_partitions(
            silver.DAILY,
            kpis.compute_kpis(
                combined_df.filter(col("month").isin(affected_months)), kpis.DAILY
            ),
        )
    log.info("%s: refreshed months %s", lake.identifier(silver.DAILY), affected_months)
    return affected_months


def initialize_state(lake: Lake, flights_df: DataFrame) -> None:
    """Overwrite the state table from the initial load. Later updates do not reread these flights."""
    lake.replace(STATE, kpis.kpi_state(flights_df).selectExpr("NULL AS batch_no", "*"))


def store_batch_states(lake: Lake, reports_df: DataFrame) -> None:
    """Write the KPI state of each batch. Batches must be complete, as replaying one overwrites its state."""
    lake.replace_partitions(STATE, kpis.kpi_state(reports_df, by=["batch_no"]))


def merge_batches(lake: Lake, reports_df: DataFrame) -> list[TableSize]:
    """Merge batches into the initialized state and write the three Silver tables, matching a full rebuild."""
    lake.require(STATE)
    store_batch_states(lake, reports_df)
    return silver.publish(lake, kpis.merge_states(lake.read(STATE)))
