"""Register an existing lake's tables in the session catalog."""

import hashlib
import logging
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from airledger.errors import MissingSourceError
from airledger.functions.sql import text
from airledger.operators.combining import union_all
from airledger.plans import deliveries
from airledger.runtime import run_concurrently
from airledger.sources import files
from airledger.sources.lake import Lake, Table, to_catalog_name

log = logging.getLogger(__name__)


def _infer_table(lake: Lake, layer: str, name: str) -> Table | None:
    """Infer the schema and partitioning of an externally written table from its Parquet files, if it has any."""
    table_path = f"{lake.root}/{layer}/{name}"
    files_df = lake.spark.read.format("binaryFile").load(
        files.escape_glob(table_path), pathGlobFilter="*.parquet"
    )
    if not (parquet_files := files_df.inputFiles()):
        return None
    df = lake.spark.read.parquet(files.escape_glob(table_path))
    # Decode twice: file paths are URI-encoded, and partition directory names have their own escaping.
    path_segments = (
        unquote(parquet_files[0]).rpartition(f"/{layer}/{name}/")[2].split("/")[:-1]
    )
    partition_by = tuple(
        unquote(segment.partition("=")[0])
        for segment in path_segments
        if "=" in segment
    )
    return Table(layer, name, dict(df.dtypes), partition_by)


def discover_tables(lake: Lake) -> list[Table]:
    """List tables with a directory in the lake, even if empty. Skip undeclared directories without Parquet files."""
    paths = files.glob_paths(
        lake.spark, f"{files.escape_glob(lake.root)}/[!._]*/[!._]*", folders_only=True
    )
    names = [path.split("/")[-2:] for path in paths]
    return list(
        filter(
            None,
            (
                lake.declaration(layer, name) or _infer_table(lake, layer, name)
                for layer, name in names
            ),
        )
    )


def reopen_lake(
    spark: SparkSession, location: str, prefix: str = "flights", scratch: bool = False
) -> Lake:
    """Register every stored table in the catalog for SQL access, without modifying data files.

    If another lake already uses ``prefix``, preserve its entries and append a hash of this lake's root to the prefix.
    """
    lake = Lake(spark, location, prefix, scratch=scratch)
    tables = discover_tables(lake)
    if not tables:
        raise MissingSourceError(f"there is no table in {lake.root}")
    layer_names = sorted({table.layer for table in tables})
    locations = [
        entry.location
        for layer in layer_names
        for entry in lake.entries(layer)
        if entry.location
    ]
    if not all(location.startswith(f"{lake.root}/") for location in locations):
        lake = Lake(
            spark,
            location,
            f"{prefix}_{hashlib.sha256(lake.root.encode()).hexdigest()[:8]}",
            scratch=scratch,
        )
        log.warning(
            "%s is taken by another lake, so this one is opened as %s",
            prefix,
            lake.prefix,
        )
    for layer in layer_names:
        lake.create_namespace(layer)
    run_concurrently(spark, lake.register, tables)
    if deliveries.LOADS in tables:
        deliveries.create_views(lake)
    return lake


def list_catalog(lake: Lake) -> DataFrame:
    """Query each table through the catalog and return its namespace, layer, name, row count and column count."""

    def get_table_stats(table: Table) -> DataFrame:
        df = lake.spark.table(lake.identifier(table))
        return df.selectExpr(
            f"{text(lake.namespace(table.layer))} AS namespace",
            f"{text(table.layer)} AS layer",
            f"{text(to_catalog_name(table.name))} AS table_name",
            "count(*) AS row_count",
            f"{len(df.columns)} AS column_count",
        )

    return union_all(map(get_table_stats, discover_tables(lake)))
