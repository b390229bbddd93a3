"""Helpers for building small test inputs and comparing results."""

import datetime
import math
import os
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from airledger import schemas
from airledger.sources.dataset import TABLES

_ARROW_TYPES = {
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

DEFAULT_FLIGHT = {
    "year": 2015,
    "month": 1,
    "day": 1,
    "airline": "AA",
    "flight_number": 1,
    "origin_airport": "LAX",
    "destination_airport": "SFO",
    "cancelled": 0,
}


def get_sample_data_dir(scale: str) -> str:
    """Return the directory of generated tables for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(
    columns: schemas.Columns, rows: Iterable[Mapping | tuple]
) -> pa.Table:
    """Build an Arrow table from tuples in column order, or from mappings whose missing columns become null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    return pa.Table.from_pylist(
        [row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows],
        schema,
    )


def table(
    spark: SparkSession, columns: schemas.Columns, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame from rows in either format accepted by ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(columns, rows))


def make_flights_df(spark: SparkSession, *changes: Mapping) -> DataFrame:
    """Build a flights DataFrame with one row per mapping of overrides to ``DEFAULT_FLIGHT``."""
    return table(
        spark,
        schemas.FLIGHTS,
        [DEFAULT_FLIGHT | dict(overrides) for overrides in changes],
    )


def make_report(record_id: int, minute: int = 0, batch_no: int = 1, **changes) -> dict:
    """Build a report from ``DEFAULT_FLIGHT`` with overrides, received ``minute`` minutes after 2015-01-02 00:00 UTC."""
    received_at = datetime.datetime(
        2015, 1, 2, tzinfo=datetime.UTC
    ) + datetime.timedelta(minutes=minute)
    return {
        "record_id": record_id,
        "batch_no": batch_no,
        "received_at": received_at,
        **DEFAULT_FLIGHT,
        **changes,
    }


def make_file_line_rows(files: Mapping[str, str], *leading_values) -> list[tuple]:
    """Split file contents into ``(*leading_values, name, line_number, line)`` rows."""
    return [
        (*leading_values, name, line_number, line)
        for name, content in files.items()
        for line_number, line in enumerate(content.split("\n"), start=1)
    ]


def write_files(output_dir: Path, files: Mapping[str, str]) -> str:
    """Write text files from a name-to-content mapping and return the directory path."""
    for name, content in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_text(content, encoding="utf-8", newline="")
    return str(output_dir)


def write_data_dir(data_dir: Path, **tables: Iterable) -> str:
    """Write every dataset table as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in TABLES.items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, ())),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def get_data_file_mtimes(location: str) -> dict[str, int]:
    """Map each Parquet file under a local table location to its modification time in nanoseconds."""
    root = Path(location.removeprefix("file:"))
    return {
        str(path.relative_to(root)): path.stat().st_mtime_ns
        for path in root.rglob("*.parquet")
    }


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def query_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a query in DuckDB and return the result as a pandas DataFrame."""
    return connect_duckdb(data_dir).sql(sql).df()


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    )


def _to_tuples(arrow_table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls last."""
    return sorted(_to_tuples(df.toArrow()), key=_sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in result.schema]
        for result in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
