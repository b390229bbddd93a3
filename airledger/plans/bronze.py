"""Bronze layer: ingest source files into typed tables, one row per data line."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airledger.operators.cleaning import parse_fields
from airledger.operators.quality import require_not_null
from airledger.runtime import run_concurrently
from airledger.schemas import NAME_COLUMNS, SOURCES
from airledger.sources.csv import CsvSource
from airledger.sources.lake import Lake, Table, TableSize

LAYER = "bronze"
TABLES = {name: Table(LAYER, name, columns) for name, columns in SOURCES.items()}
FLIGHTS = TABLES["flights"]
AIRLINES = TABLES["airlines"]
AIRPORTS = TABLES["airports"]


def open_validated_source(spark: SparkSession, name: str, source_dir: str) -> CsvSource:
    """Open a source and validate that it has data, all required columns and, for lookups, no null codes."""
    source = CsvSource.in_folder(spark, name, source_dir)
    source.validate()
    if name in NAME_COLUMNS:
        require_not_null(name, source.rows(), "iata_code")
    return source


def _ingest(lake: Lake, source_dir: str, names: Sequence[str]) -> list[TableSize]:
    spark = lake.spark
    sources = run_concurrently(
        spark, lambda name: open_validated_source(spark, name, source_dir), names
    )
    lake.create_namespace(LAYER)

    def write_table(table: Table, fields: DataFrame) -> DataFrame:
        lake.replace(table, parse_fields(fields, table.columns))
        return lake.read(table)

    def load_source(name: str) -> TableSize:
        sources[name].load(partial(write_table, TABLES[name]))
        return lake.measure(TABLES[name])

    return list(run_concurrently(spark, load_source, names).values())


def run_bronze(lake: Lake, source_dir: str) -> list[TableSize]:
    """Overwrite the three Bronze tables from the CSV files in ``source_dir``.

    Nothing is written unless every source exists and has data, every header has the required columns,
    and the lookup tables have no null codes.
    """
    return _ingest(lake, source_dir, list(SOURCES))


def ingest_code_lists(lake: Lake, source_dir: str) -> list[TableSize]:
    """Overwrite only the airline and airport lookup tables, which are updated on a separate schedule."""
    return _ingest(lake, source_dir, list(NAME_COLUMNS))
