"""Gold layer: flights enriched with airline and airport names for analytics."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from airledger.errors import ValidationError
from airledger.operators.enrichment import (
    ENRICHED_COLUMNS,
    ENRICHED_NAME_COLUMNS,
    enrich_flights,
)
from airledger.operators.quality import require_unique_codes
from airledger.plans import bronze
from airledger.sources.lake import Lake, Table, TableSize

log = logging.getLogger(__name__)

LAYER = "gold"
FLIGHTS = Table(LAYER, "vuelos_analitica", ENRICHED_COLUMNS)
FLIGHTS_BY_MONTH = replace(FLIGHTS, partition_by=("month",))


@dataclass(frozen=True)
class GoldReport:
    """Size of the Gold table and the non-null count of each enriched name column."""

    size: TableSize
    filled_names: dict[str, int]


def enrich_with_names(lake: Lake, flights_df: DataFrame) -> DataFrame:
    """Enrich flights with airline and airport names from the lake's code lists."""
    airlines_df = lake.read(bronze.AIRLINES)
    airports_df = lake.read(bronze.AIRPORTS)
    require_unique_codes(airlines_df, airports_df)
    return enrich_flights(flights_df, airlines_df, airports_df)


def build_gold(lake: Lake) -> None:
    """Rebuild Gold from the three Bronze tables, preserving month partitioning if the lake is updated incrementally."""
    lake.require(*bronze.TABLES.values())
    by_month = lake.is_partitioned(FLIGHTS) and lake.is_partitioned(bronze.FLIGHTS)
    lake.replace(
        FLIGHTS_BY_MONTH if by_month else FLIGHTS,
        enrich_with_names(lake, lake.read(bronze.FLIGHTS)),
    )


def has_name_coverage(df: DataFrame) -> bool:
    """Return whether every enriched name column has at least one non-null value.

    If so, any table containing these rows passes ``validate_gold``.
    """
    return all(
        df.selectExpr(*(f"count({column})" for column in ENRICHED_NAME_COLUMNS)).first()
    )


def validate_gold(lake: Lake) -> GoldReport:
    """Scan the full Gold table to check that it is non-empty and no enriched name column is entirely null."""
    name = lake.identifier(FLIGHTS)
    gold_df = lake.read(FLIGHTS)
    row_count, *non_null_counts = gold_df.selectExpr(
        "count(*)", *(f"count({column})" for column in ENRICHED_NAME_COLUMNS)
    ).first()
    report = GoldReport(
        TableSize(name, row_count, len(gold_df.columns)),
        dict(zip(ENRICHED_NAME_COLUMNS, non_null_counts, strict=True)),
    )
    log.info("wrote %s, filled names %s", report.size, report.filled_names)
    if not row_count:
        raise ValidationError(f"{name} has no rows")
    if null_columns := [
        column for column, count in report.filled_names.items() if not count
    ]:
        raise ValidationError(
            f"{name} has no {', '.join(null_columns)} at all; do the code lists match the flights?"
        )
    return report


def run_gold(lake: Lake) -> GoldReport:
    """Rebuild and validate the Gold table."""
    build_gold(lake)
    return validate_gold(lake)
