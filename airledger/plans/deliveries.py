"""Load each delivery in an inbox atomically.

A run writes its rows to three tables under a new load number, then commits them all at once by appending
that number to ``delivery_loads``. Readers use the views ``delivered_flights``, ``delivered_airlines`` and
``delivered_airports``, which expose only published loads.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from airledger.functions.sql import aliased_columns
from airledger.operators.cleaning import parse_fields
from airledger.operators.combining import KeySet, union_all
from airledger.operators.deliveries import extract_raw_fields, get_rejection_reasons
from airledger.plans import bronze
from airledger.runtime import checkpoint, run_concurrently, create_small_df
from airledger.schemas import SOURCES
from airledger.sources.csv import CsvLines
from airledger.sources.lake import Lake, Table

LOADS = Table(bronze.LAYER, "delivery_loads", {"load_no": "int"})
TABLES = {
    name: Table(
        bronze.LAYER,
        f"delivery_{name}",
        {"delivery_id": "bigint", **columns, **LOADS.columns},
        ("load_no",),
    )
    for name, columns in SOURCES.items()
}
_ROW_COUNTS = {
    "airline_rows": "airlines",
    "airport_rows": "airports",
    "flight_rows": "flights",
}


def _published_rows_sql(lake: Lake, source: str) -> str:
    return f"""
        SELECT delivery_id, {", ".join(SOURCES[source])} FROM {lake.identifier(TABLES[source])}
        WHERE load_no IN (SELECT load_no FROM {lake.identifier(LOADS)})"""


def create_views(lake: Lake) -> None:
    """Create or replace the three catalog views over published rows."""
    for source in SOURCES:
        view = f"{lake.namespace(bronze.LAYER)}.delivered_{source}"
        lake.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS {_published_rows_sql(lake, source)}"
        )


def read_published(lake: Lake, source: str) -> DataFrame:
    """Read the published ``flights``, ``airlines`` or ``airports``, including their ``delivery_id``."""
    return lake.spark.sql(_published_rows_sql(lake, source))


def _write_and_publish(lake: Lake, inbox: CsvLines) -> None:
    """Write and publish one load. After a failure, the next load reuses its number and overwrites any partial output."""
    load_no = lake.read(LOADS).count() + 1
    raw_fields = extract_raw_fields(inbox)

    def write_source(source: str) -> None:
        parsed_df = parse_fields(raw_fields[source], SOURCES[source]).withColumn(
            "load_no", lit(load_no)
        )
        lake.replace_partitions(TABLES[source], parsed_df, [(load_no,)])

    run_concurrently(lake.spark, write_source, SOURCES)
    lake.append(LOADS, create_small_df(lake.spark, [(load_no,)], "load_no int"))


def load_deliveries(lake: Lake, inbox: CsvLines) -> DataFrame:
    """Load valid deliveries that are not yet published, and return the status of every delivery in the inbox.

    All deliveries are validated before the first write, so rows from a rejected delivery never reach a table.
    """
    validation_df = checkpoint(get_rejection_reasons(inbox))
    lake.create_namespace(bronze.LAYER)
    run_concurrently(lake.spark, lake.create, [LOADS, *TABLES.values()])
    create_views(lake)
    valid_ids_df = validation_df.filter("reason IS NULL").select("delivery_id")
    new_ids_df = checkpoint(
        valid_ids_df.join(read_published(lake, "airlines"), "delivery_id", "anti")
    )
    if not new_ids_df.isEmpty():
        _write_and_publish(
            lake, replace(inbox, data=KeySet(new_ids_df).keep(inbox.data))
        )

    published_dfs = [
        read_published(lake, source).selectExpr("delivery_id", f"1 AS {name}")
        for name, source in _ROW_COUNTS.items()
    ]
    counts_df = (
        union_all(published_dfs)
        .groupBy("delivery_id")
        .agg(*aliased_columns({name: f"count({name})" for name in _ROW_COUNTS}))
    )
    return validation_df.join(counts_df, "delivery_id", "left").selectExpr(
        "delivery_id",
        "reason IS NULL AS loaded",
        "reason",
        *(f"coalesce({name}, 0) AS {name}" for name in _ROW_COUNTS),
    )
