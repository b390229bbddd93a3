"""Validate flights against the relational model's constraints and quarantine invalid rows with their violations."""

from airledger.errors import ValidationError
from airledger.operators.quality import with_rule_violations
from airledger.plans import bronze
from airledger.runtime import compact_partitions, run_concurrently
from airledger.schemas import FLIGHTS
from airledger.sources.lake import Lake, Table, TableSize

CLEAN = Table(bronze.LAYER, "clean_flights", FLIGHTS)
QUARANTINED = Table(
    bronze.LAYER, "quarantined_flights", {**FLIGHTS, "reasons": "string"}
)


def run_quarantine(lake: Lake) -> list[TableSize]:
    """Write each Bronze flight to either the clean or the quarantine table, and reconcile the row counts."""
    flights_df = lake.read(bronze.FLIGHTS)
    checked_df = with_rule_violations(
        flights_df, lake.read(bronze.AIRLINES), lake.read(bronze.AIRPORTS)
    )
    outputs = {
        CLEAN: checked_df.filter("reasons = ''"),
        QUARANTINED: compact_partitions(checked_df.filter("reasons <> ''")),
    }
    lake.replace_all(outputs)
    sizes = list(run_concurrently(lake.spark, lake.measure, outputs).values())
    written_count = sum(size.rows for size in sizes)
    expected_count = flights_df.count()
    if written_count != expected_count:
        raise ValidationError(
            f"{expected_count} flights became {written_count} clean and quarantined rows"
        )
    return sizes
