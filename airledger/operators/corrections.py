"""Upsert late-arriving reports and corrections, keeping the latest report for each flight."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from airledger.functions.sql import all_present, aliased_columns
from airledger.operators.combining import KeySet, union_all
from airledger.operators.ordering import top_n_per_group
from airledger.runtime import checkpoint
from airledger.schemas import FLIGHT_KEY, FLIGHTS, REPORTS, Columns

HAS_FLIGHT_KEY = all_present(FLIGHT_KEY)

# Reports are compared on these columns, in this order; the greater version is the newer report.
VERSION: Columns = {name: REPORTS[name] for name in ("received_at", "record_id")}
MERGED_COLUMNS: Columns = {**FLIGHTS, "action": "string", **VERSION}


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each flight, dropping reports with an incomplete flight key."""
    sort_order = [desc(column) for column in VERSION]
    return top_n_per_group(
        reports.filter(HAS_FLIGHT_KEY), FLIGHT_KEY, sort_order, 1
    ).drop("place")


def to_merge_target(flights: DataFrame) -> DataFrame:
    """Convert flights to an initial merge target, with action ``kept`` and null version columns."""
    null_version_exprs = [
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in VERSION.items()
    ]
    return flights.selectExpr(*FLIGHTS, "'kept' AS action", *null_version_exprs)


def get_upserts(target: DataFrame, reports: DataFrame) -> DataFrame:
    """Return each flight's latest report, in the merge target's schema, if it is newer than the target's version.

    The action is ``updated`` if the flight was in the initial load and ``inserted`` otherwise. Each row keeps its
    report's version, so the merge is idempotent and independent of report order and batching. Only keys and
    version metadata are read from the target, and they are pre-aggregated to one row per flight before the shuffle.
    """
    join_keys = list(FLIGHT_KEY)
    latest_reports = checkpoint(get_latest_reports(reports))
    version_expr = f"struct({', '.join(VERSION)})"
    version_aggs = {
        "first_load": "any(action <> 'inserted')",
        "standing": f"max(if(action = 'kept', NULL, {version_expr}))",
    }
    current_versions = (
        KeySet(latest_reports.select(*join_keys))
        .narrow(target)
        .groupBy(*join_keys)
        .agg(*aliased_columns(version_aggs))
    )
    upserts = latest_reports.join(current_versions, join_keys, "left").filter(
        f"standing IS NULL OR {version_expr} > standing"
    )
    return checkpoint(
        upserts.selectExpr(
            *FLIGHTS, "if(first_load, 'updated', 'inserted') AS action", *VERSION
        )
    )


def apply_upserts(target: DataFrame, upserts: DataFrame) -> DataFrame:
    """Merge the output of ``get_upserts`` into the target, replacing rows by flight key in one scan and one join."""
    return union_all([KeySet(upserts.select(*FLIGHT_KEY)).remove(target), upserts])
