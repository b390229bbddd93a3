"""Code list jobs: apply a new version of the lists and repair numeric airport codes in flights."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame

from airledger.errors import ValidationError
from airledger.operators.code_lists import (
    diff_code_list_versions,
    numeric_code_mapping,
    with_repaired_codes,
)
from airledger.operators.combining import union_all
from airledger.operators.quality import require_unique_codes
from airledger.plans import bronze, gold
from airledger.runtime import run_concurrently, materialize_to_parquet
from airledger.schemas import FLIGHTS, NAME_COLUMNS, SOURCES
from airledger.sources import files
from airledger.sources.lake import Lake, Table, TableSize

_CHANGE_COLUMNS = (
    "table_name",
    "iata_code",
    "change",
    "changed_columns",
    "old_name",
    "new_name",
)
CHANGES = Table(
    "reports",
    "code_list_changes",
    {**dict.fromkeys(_CHANGE_COLUMNS, "string"), "affected_flights": "bigint"},
)
NUMERIC_CODES = Table(
    bronze.LAYER,
    "numeric_airport_codes",
    {
        "numeric_code": "string",
        "listed_code": "string",
        "votes": "bigint",
        "all_votes": "bigint",
    },
)
REPAIRED_FLIGHTS = Table(
    bronze.LAYER, "repaired_flights", {**FLIGHTS, "repaired_codes": "int"}
)


def _checksum(code_lists: Mapping[str, DataFrame]) -> int:
    hashes_df = union_all(
        df.selectExpr("xxhash64(to_json(struct(*))) AS hash")
        for df in code_lists.values()
    )
    return hashes_df.selectExpr("bit_xor(hash)").first()[0]


def replace_code_lists(lake: Lake, source_dir: str) -> DataFrame:
    """Put a folder's ``airlines.csv`` and ``airports.csv`` in force, rebuild Gold, and save and return the changes.

    The report is saved, and the edition noted, while the old lists are still there. A later run with the same
    edition keeps that report, since the lists it would compare with are already partly or wholly gone.
    """
    spark = lake.spark
    marker_path = f"{lake.work_path(CHANGES)}/edition"
    lake.require(bronze.FLIGHTS)

    def read_code_list(name: str) -> DataFrame:
        return materialize_to_parquet(
            bronze.open_validated_source(spark, name, source_dir)
            .rows()
            .selectExpr(*SOURCES[name])
        )

    new_lists = run_concurrently(spark, read_code_list, NAME_COLUMNS)
    require_unique_codes(**new_lists)
    new_checksum = _checksum(new_lists)
    marker = json.loads(files.read_marker(spark, marker_path) or "{}")
    if marker != {"edition": new_checksum, "in_force": False}:
        old_lists = {name: lake.read(bronze.TABLES[name]) for name in NAME_COLUMNS}
        if not marker.get("edition") == new_checksum == _checksum(old_lists):
            lake.replace(
                CHANGES,
                diff_code_list_versions(
                    lake.read(bronze.FLIGHTS), old_lists, new_lists
                ),
            )
        files.write_marker(
            spark, marker_path, json.dumps({"edition": new_checksum, "in_force": False})
        )
    lake.replace_all({bronze.TABLES[name]: df for name, df in new_lists.items()})
    gold.run_gold(lake)
    files.write_marker(
        spark, marker_path, json.dumps({"edition": new_checksum, "in_force": True})
    )
    return lake.read(CHANGES)


def repair_airport_codes(lake: Lake) -> TableSize:
    """Write the five-digit airport code mapping and a copy of Bronze flights with the mapping applied."""
    flights_df = lake.read(bronze.FLIGHTS)
    lake.replace(
        NUMERIC_CODES, numeric_code_mapping(flights_df, lake.read(bronze.AIRPORTS))
    )
    lake.replace(
        REPAIRED_FLIGHTS, with_repaired_codes(flights_df, lake.read(NUMERIC_CODES))
    )
    size = lake.measure(REPAIRED_FLIGHTS)
    expected_count = flights_df.count()
    if size.rows != expected_count:
        raise ValidationError(
            f"{expected_count} flights became {size.rows} repaired ones"
        )
    return size
