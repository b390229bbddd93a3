"""Validate all deliveries in an inbox as a single batch.

The inbox is a table of CSV lines keyed by ``delivery_id`` and ``file_name``. Each delivery is expected to contain
flights and its own airline and airport lookup files; any other files are ignored.
"""

from pyspark.sql import DataFrame

from airledger.functions.fields import is_unfit, typed_value
from airledger.functions.sql import (
    explode_records,
    first_matching_label,
    aliased_columns,
    text,
)
from airledger.operators.combining import union_all
from airledger.operators.quality import find_duplicate_keys
from airledger.runtime import run_concurrently
from airledger.schemas import (
    FOREIGN_KEYS,
    LENGTH_LIMITS,
    NAME_COLUMNS,
    REQUIRED_COLUMNS,
    SOURCES,
    get_numeric_columns,
)
from airledger.sources.csv import CsvLines, field_no, missing_columns

_FILE_KEY = ["delivery_id", "file_name"]


def _file_name_literal(source: str) -> str:
    return text(f"{source}.csv")


def _filter_source_files(inbox: CsvLines, *sources: str) -> CsvLines:
    return inbox.files_where(
        f"file_name IN ({', '.join(map(_file_name_literal, sources))})"
    )


def _read_lookup_codes(inbox: CsvLines) -> DataFrame:
    return _filter_source_files(inbox, *NAME_COLUMNS).rows({"iata_code": "string"})


def _get_delivery_ids(inbox: CsvLines) -> DataFrame:
    return inbox.headers.select("delivery_id").distinct()


def check_delivery_files(inbox: CsvLines) -> DataFrame:
    """Run the Bronze ingestion checks on each delivery's expected files and report the result of each check."""
    expected_files = _get_delivery_ids(inbox).selectExpr(
        "*",
        explode_records(
            {"file_name": _file_name_literal(source)} for source in SOURCES
        ),
    )
    row_counts = inbox.data.groupBy(*_FILE_KEY).agg(
        *aliased_columns({"data_rows": "count(*)"})
    )
    null_code_counts = (
        _read_lookup_codes(inbox)
        .filter("iata_code IS NULL")
        .groupBy(*_FILE_KEY)
        .agg(*aliased_columns({"null_codes": "count(*)"}))
    )
    missing_column_cases = " ".join(
        f"WHEN {_file_name_literal(s)} THEN {missing_columns(REQUIRED_COLUMNS[s])}"
        for s in SOURCES
    )
    return (
        expected_files.join(inbox.headers, _FILE_KEY, "left")
        .join(row_counts, _FILE_KEY, "left")
        .join(null_code_counts, _FILE_KEY, "left")
        .selectExpr(
            *_FILE_KEY,
            "names IS NOT NULL AS present",
            "coalesce(data_rows, 0) AS data_rows",
            f"CASE file_name {missing_column_cases} END AS missing_columns",
            f"if({field_no('iata_code')} IS NULL, 0, coalesce(null_codes, 0)) AS null_codes",
        )
        .selectExpr(
            "*", "data_rows > 0 AND missing_columns = '' AND null_codes = 0 AS passed"
        )
        .selectExpr(
            "*", "bool_and(passed) OVER (PARTITION BY delivery_id) AS delivery_passed"
        )
    )


def find_duplicate_codes(inbox: CsvLines) -> DataFrame:
    """Return the duplicate codes in each lookup file, with the line number of their first occurrence."""
    return find_duplicate_keys(
        _read_lookup_codes(inbox),
        [*_FILE_KEY, "iata_code"],
        {"first_line_no": "min(line_no)"},
    )


def _field_rules(source: str) -> dict[str, str]:
    """Map each type and length rule of a source to a SQL predicate that is true when a raw field violates it."""
    type_rules = {
        f"type:{column}": is_unfit(column, data_type)
        for column, data_type in get_numeric_columns(SOURCES[source]).items()
    }
    return type_rules | {
        f"length:{column}": f"coalesce(length({typed_value(column, 'string')}) > {limit}, false)"
        for column, limit in LENGTH_LIMITS[source].items()
    }


def extract_raw_fields(inbox: CsvLines) -> dict[str, DataFrame]:
    """Return one DataFrame per source, with its schema columns extracted from every data line as raw strings."""
    return run_concurrently(
        inbox.data.sparkSession,
        lambda source: _filter_source_files(inbox, source).fields(SOURCES[source]),
        SOURCES,
    )


def _extract_code_occurrences(source: str, raw_df: DataFrame) -> DataFrame:
    """Return one row per code that a line defines or references, with that line's validation flags."""
    flagged_df = raw_df.selectExpr(
        "*", f"{' OR '.join(_field_rules(source).values())} AS bad_value"
    )
    if source in NAME_COLUMNS:
        code_columns, listed_flag, is_name_null = (
            {"iata_code": source},
            1,
            f"{typed_value(NAME_COLUMNS[source], 'string')} IS NULL",
        )
    else:
        code_columns, listed_flag, is_name_null = FOREIGN_KEYS, 0, "false"
    return flagged_df.selectExpr(
        "delivery_id",
        "bad_value",
        f"{listed_flag} AS listed",
        f"{is_name_null} AS unnamed",
        explode_records(
            {"code_list": text(table_name), "code": typed_value(column, "string")}
            for column, table_name in code_columns.items()
        ),
    )


def get_rejection_reasons(inbox: CsvLines) -> DataFrame:
    """Return each delivery's first relational constraint violation as ``reason``, or null if there is none.

    Lookup codes and foreign keys are matched in one aggregation instead of a join, so even a very large delivery
    is reduced to its distinct codes before the shuffle.
    """
    code_aggs = {
        "times_listed": "sum(listed)",
        "used": "bool_or(listed = 0)",
        "bad_value": "bool_or(bad_value)",
        "unnamed": "bool_or(unnamed)",
    }
    has_all_lookups = " AND ".join(
        f"bool_or(code_list = {text(name)} AND times_listed > 0)"
        for name in NAME_COLUMNS
    )
    reason_expr = first_matching_label(
        {
            "no_data": f"NOT (bool_or(used) AND {has_all_lookups})",
            "bad_value": "bool_or(bad_value)",
            "null_value": "bool_or(times_listed > 0 AND (code IS NULL OR unnamed))",
            "repeated_code": "bool_or(times_listed > 1)",
            "orphan": "bool_or(times_listed = 0 AND code IS NOT NULL)",
        }
    )
    validation_results = (
        union_all(
            _extract_code_occurrences(source, raw_df)
            for source, raw_df in extract_raw_fields(inbox).items()
        )
        .groupBy("delivery_id", "code_list", "code")
        .agg(*aliased_columns(code_aggs))
        .groupBy("delivery_id")
        .agg(*aliased_columns({"reason": reason_expr, "has_data": "true"}))
    )
    deliveries = _get_delivery_ids(inbox).join(
        validation_results, "delivery_id", "left"
    )
    return deliveries.selectExpr(
        "delivery_id", "if(has_data, reason, 'no_data') AS reason"
    )
