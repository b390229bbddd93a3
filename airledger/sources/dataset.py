"""Read input tables from a data directory, where each is a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from airledger import schemas
from airledger.errors import MissingSourceError
from airledger.sources import files

TABLES = {
    **schemas.SOURCES,
    "flight_batches": schemas.REPORTS,
    "flights_csv": schemas.FILE_LINES,
    "codes_csv": schemas.FILE_LINES,
    "inbox_csv": schemas.DELIVERY_LINES,
    "traffic_series": schemas.SERIES,
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def get_table_glob(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return a glob matching only this table. Streaming sources accept a directory or glob, but not a single file."""
    path = get_table_path(data_dir, table_name)
    if not files.exists(spark, path):
        raise MissingSourceError(f"there is no table at {path}")
    parent_dir, _, basename = path.rpartition("/")
    return parent_dir + "/{" + basename + "}"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory with its declared schema."""
    return spark.read.schema(schemas.to_ddl(TABLES[table_name])).parquet(
        get_table_path(data_dir, table_name)
    )


def read_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read ``flights``, ``airlines`` and ``airports``, keyed by table name."""
    return {
        table_name: read_table(spark, data_dir, table_name)
        for table_name in schemas.SOURCES
    }
