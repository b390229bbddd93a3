"""Inspect and load raw CSV files stored as tables with one row per line."""

from pyspark.sql import DataFrame, SparkSession

from airledger.operators import deliveries, source_checks
from airledger.plans.deliveries import load_deliveries
from airledger.queries.sql_parts import (
    NUMBER_PATTERN,
    csv_violations,
    csv_headers,
    csv_text,
    csv_value,
    csv_values,
)
from airledger.queries.workspace import create_scratch_lake
from airledger.schemas import (
    FLIGHTS,
    LENGTH_LIMITS,
    REQUIRED_COLUMNS,
    SOURCES,
    get_numeric_columns,
)
from airledger.sources.csv import CsvLines
from airledger.sources.dataset import read_table

_RAW_FLIGHT_FIELDS = csv_text("flights_csv", FLIGHTS)
_DELIVERY_FILE_KEY = "delivery_id, file_name"
_DELIVERED_CODES = csv_text("inbox_csv", ["iata_code"], _DELIVERY_FILE_KEY)


def _read_inbox(spark: SparkSession, data_dir: str) -> CsvLines:
    return CsvLines.of(read_table(spark, data_dir, "inbox_csv"))


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five parsed rows of each flight file."""
    return source_checks.preview(read_table(spark, data_dir, "flights_csv"))


FILE_PREVIEW_SQL = f"""
SELECT file_name, line_no, {csv_values(FLIGHTS)} FROM {_RAW_FLIGHT_FIELDS}
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) <= 5"""


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check raw flight fields against their declared numeric types."""
    return source_checks.check_type_conformance(
        read_table(spark, data_dir, "flights_csv")
    )


TYPE_CONFORMANCE_SQL = f"WITH lines AS MATERIALIZED {_RAW_FLIGHT_FIELDS} " + " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, '{data_type}' AS declared_type, count(*) - count(field) AS missing_values,
               count(parsed) AS valid_values, count(field) - count(parsed) AS violations,
               min(field) FILTER (parsed IS NULL) AS example
        FROM (SELECT {column} AS field, {csv_value(column, data_type)} AS parsed FROM lines)"""
    for column, data_type in get_numeric_columns(FLIGHTS).items()
)


def detect_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect differences in column order and inferred types across flight files."""
    return source_checks.schema_drift(read_table(spark, data_dir, "flights_csv"))


_INFERRED_TYPES_SQL = " UNION ALL ".join(
    f"""SELECT file_name, '{column}' AS column_name, list_position(names, '{column}') AS field_no,
               CASE WHEN field_no IS NULL THEN 'absent' WHEN count({column}) = 0 THEN 'empty'
                    WHEN bool_and(regexp_full_match({column}, ' *[+-]?[0-9]+ *')) THEN 'integer'
                    WHEN bool_and(regexp_full_match({column}, {NUMBER_PATTERN})) THEN 'decimal' ELSE 'text' END AS kind
        FROM headers LEFT JOIN lines USING (file_name) GROUP BY file_name, names"""
    for column in FLIGHTS
)
SCHEMA_DRIFT_SQL = f"""
WITH headers AS MATERIALIZED {csv_headers("flights_csv")}, lines AS MATERIALIZED {_RAW_FLIGHT_FIELDS}
SELECT * EXCLUDE (files), first(kind) OVER (PARTITION BY column_name ORDER BY files DESC, kind) AS usual_kind,
       kind <> usual_kind AS drifted
FROM (SELECT *, count(*) OVER (PARTITION BY column_name, kind) AS files FROM ({_INFERRED_TYPES_SQL}))"""


def check_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each delivery's three files would pass Bronze validation."""
    return deliveries.check_delivery_files(_read_inbox(spark, data_dir))


_EXPECTED_FILES = ", ".join(
    f"('{source}.csv', {sorted(columns)})"
    for source, columns in REQUIRED_COLUMNS.items()
)
DELIVERY_GATE_SQL = f"""
SELECT *, bool_and(passed) OVER (PARTITION BY delivery_id) AS delivery_passed
FROM (
    SELECT delivery_id, file_name, names IS NOT NULL AS present, count(line_no) AS data_rows,
           coalesce(array_to_string([c FOR c IN required IF list_contains(names, c) IS NOT TRUE], ','), '')
               AS missing_columns,
           count(line_no) FILTER (iata_code IS NULL AND list_contains(names, 'iata_code')
                                  AND file_name <> 'flights.csv') AS null_codes,
           data_rows > 0 AND missing_columns = '' AND null_codes = 0 AS passed
    FROM (SELECT delivery_id, unnest(['flights.csv', 'airlines.csv', 'airports.csv']) AS file_name
          FROM (SELECT DISTINCT delivery_id FROM inbox_csv))
    JOIN (VALUES {_EXPECTED_FILES}) expected(file_name, required) USING (file_name)
    LEFT JOIN {csv_headers("inbox_csv", _DELIVERY_FILE_KEY)} USING ({_DELIVERY_FILE_KEY})
    LEFT JOIN {_DELIVERED_CODES} USING ({_DELIVERY_FILE_KEY})
    GROUP BY delivery_id, file_name, names, required)"""


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IATA codes in each delivery's lookup files."""
    return deliveries.find_duplicate_codes(_read_inbox(spark, data_dir))


REPEATED_CODES_SQL = f"""
SELECT delivery_id, file_name, iata_code, count(*) AS occurrences, min(line_no) AS first_line_no
FROM {_DELIVERED_CODES} WHERE file_name IN ('airlines.csv', 'airports.csv') AND iata_code IS NOT NULL
GROUP BY ALL HAVING count(*) > 1"""


def load_deliveries_atomic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivery atomically and report its outcome."""
    return load_deliveries(create_scratch_lake(spark), _read_inbox(spark, data_dir))


_DELIVERED_LINES = ", ".join(
    f"""new_{source} AS MATERIALIZED (
        SELECT *, {csv_violations(columns, LENGTH_LIMITS[source])} AS faulty
        FROM {csv_text("inbox_csv", columns, _DELIVERY_FILE_KEY)} WHERE file_name = '{source}.csv')"""
    for source, columns in SOURCES.items()
)
DELIVERY_OUTCOMES_SQL = f"""
WITH {_DELIVERED_LINES},
codes AS (
    SELECT delivery_id, file_name, iata_code, airline AS name, faulty FROM new_airlines
    UNION ALL SELECT delivery_id, file_name, iata_code, airport, faulty FROM new_airports
), lists AS (
    SELECT delivery_id, bool_or(faulty) AS faulty, bool_or(iata_code IS NULL OR name IS NULL) AS has_null,
           count(DISTINCT (file_name, iata_code)) < count(*) AS has_repeat,
           list(iata_code) FILTER (file_name = 'airlines.csv') AS carriers,
           list(iata_code) FILTER (file_name = 'airports.csv') AS places
    FROM codes GROUP BY delivery_id
), checked AS (
    SELECT delivery_id, len(carriers) AS airlines, len(places) AS airports, count(line_no) AS flights,
           CASE WHEN count(line_no) = 0 OR carriers IS NULL OR places IS NULL THEN 'no_data'
                WHEN l.faulty OR bool_or(f.faulty) THEN 'bad_value'
                WHEN has_null THEN 'null_value'
                WHEN has_repeat THEN 'repeated_code'
                WHEN NOT bool_and(list_has_all(carriers, [airline])
                                  AND list_has_all(places, [origin_airport, destination_airport])) THEN 'orphan'
           END AS reason
    FROM (SELECT DISTINCT delivery_id FROM inbox_csv)
    LEFT JOIN lists l USING (delivery_id) LEFT JOIN new_flights f USING (delivery_id)
    GROUP BY delivery_id, carriers, places, l.faulty, has_null, has_repeat
)
SELECT delivery_id, reason IS NULL AS loaded, reason, if(loaded, airlines, 0) AS airline_rows,
       if(loaded, airports, 0) AS airport_rows, if(loaded, flights, 0) AS flight_rows
FROM checked"""
