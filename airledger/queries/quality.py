"""Data quality reports for the typed tables."""

from pyspark.sql import DataFrame, SparkSession

from airledger.operators import quality
from airledger.plans import quarantine
from airledger.queries.sql_parts import KEY_COLUMNS, all_not_null
from airledger.queries.workspace import create_scratch_lake
from airledger.schemas import (
    DELAY_CAUSES,
    FOREIGN_KEYS,
    LENGTH_LIMITS,
    NAME_COLUMNS,
    SOURCES,
)
from airledger.sources.dataset import read_sources, read_table


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for flights and the two lookup tables."""
    return quality.row_counts(read_sources(spark, data_dir))


CONTROL_TOTALS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count, {len(columns)} AS column_count FROM {table}"
    for table, columns in SOURCES.items()
)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the columns required for keys, names and KPIs."""
    return quality.count_nulls(read_sources(spark, data_dir))


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
               count(*) FILTER ({column} IS NULL) AS violations, violations = 0 AS passed FROM {table}"""
    for table, columns in quality.ESSENTIAL_COLUMNS.items()
    for column in columns
)


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count string values that exceed the relational model's length limits."""
    return quality.count_length_violations(read_sources(spark, data_dir))


LENGTH_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {limit} AS length_limit,
               count(*) FILTER (length({column}) > {limit}) AS violations,
               max(length({column}))::INTEGER AS max_length FROM {table}"""
    for table, limits in LENGTH_LIMITS.items()
    for column, limit in limits.items()
)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airline and airport codes in flights that are missing from the lookup tables."""
    return quality.find_orphan_codes(**read_sources(spark, data_dir))


UNLISTED_CODES_SQL = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {column} AS code, count(*) AS violations FROM flights
        WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT iata_code FROM {lookup_table}) GROUP BY {column}"""
    for column, lookup_table in FOREIGN_KEYS.items()
)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all relational model constraints in a single report for review before loading."""
    return quality.build_constraint_report(**read_sources(spark, data_dir))


CONSTRAINT_VIOLATIONS_SQL = " UNION ALL ".join(
    [
        f"SELECT table_name, 'length' AS check_name, column_name, violations FROM ({LENGTH_VIOLATIONS_SQL})",
        f"SELECT table_name, 'null', column_name, violations FROM ({NULL_COUNTS_SQL}) WHERE table_name <> 'flights'",
        f"SELECT table_name, 'non_empty', NULL, (row_count = 0)::BIGINT FROM ({CONTROL_TOTALS_SQL})",
        *(
            f"SELECT '{table}', 'primary_key', 'iata_code', count(iata_code) - count(DISTINCT iata_code) FROM {table}"
            for table in NAME_COLUMNS
        ),
        *(
            f"""SELECT 'flights', 'orphan', '{column}', count(f.{column})
            FROM flights f ANTI JOIN {lookup_table} ON iata_code = f.{column}"""
            for column, lookup_table in FOREIGN_KEYS.items()
        ),
    ]
)


def check_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report airline and airport name coverage in Gold, with missing names counted by reason."""
    return quality.compute_enrichment_coverage(**read_sources(spark, data_dir))


ENRICHMENT_COVERAGE_SQL = " UNION ALL ".join(
    f"""SELECT '{column}_name' AS column_name, count(*) AS total_rows, count(*) - count(f.{column}) AS null_code,
               count(f.{column}) - count(iata_code) AS unlisted_code,
               count(iata_code) - count(l.{NAME_COLUMNS[lookup_table]}) AS unnamed_code,
               count(l.{NAME_COLUMNS[lookup_table]}) AS named, named > 0 AS passed
        FROM flights f LEFT JOIN {lookup_table} l ON iata_code = f.{column}"""
    for column, lookup_table in FOREIGN_KEYS.items()
)


def check_duplicate_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate flight keys, distinguishing exact duplicates from conflicting versions."""
    return quality.find_duplicate_flights(read_table(spark, data_dir, "flights"))


DUPLICATE_FLIGHTS_SQL = f"""
SELECT {KEY_COLUMNS}, count(*) AS occurrences, count(DISTINCT f) AS versions, versions > 1 AS conflicting
FROM flights f WHERE {all_not_null(KEY_COLUMNS)} GROUP BY {KEY_COLUMNS} HAVING count(*) > 1"""


def check_delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the five delay causes sum to the arrival delay, and count mismatches by airline."""
    return quality.count_delay_cause_mismatches(read_table(spark, data_dir, "flights"))


DELAY_CAUSE_GAPS_SQL = f"""
SELECT airline, count(*) AS checked, count(*) FILTER (given < 5) AS incomplete,
       count(*) FILTER (given = 5 AND list_sum(causes) <> arrival_delay) AS mismatched,
       max(abs(list_sum(causes) - arrival_delay)) FILTER (given = 5) AS max_gap
FROM (SELECT *, [{", ".join(DELAY_CAUSES)}] AS causes, list_count(causes) AS given FROM flights)
WHERE arrival_delay IS NOT NULL AND given > 0 GROUP BY airline"""


def quarantine_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split flights into clean and quarantine tables, and return the quarantined rows with their rejection reasons."""
    lake = create_scratch_lake(spark, data_dir)
    quarantine.run_quarantine(lake)
    return lake.read(quarantine.QUARANTINED)


_RULE_VIOLATIONS = ", ".join(
    [
        *(
            f"if(length({column}) > {limit}, 'length:{column}', NULL)"
            for column, limit in LENGTH_LIMITS["flights"].items()
        ),
        *(
            f"if({column} IS NULL OR {column} IN (SELECT iata_code FROM {lookup_table}), NULL, 'orphan:{column}')"
            for column, lookup_table in FOREIGN_KEYS.items()
        ),
    ]
)
QUARANTINED_FLIGHTS_SQL = f"""
FROM (SELECT *, array_to_string(list_sort([{_RULE_VIOLATIONS}]), ',') AS reasons FROM flights) WHERE reasons <> ''"""
