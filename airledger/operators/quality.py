"""Data quality checks on typed tables: reports that count violations and validations that fail a job."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from airledger.errors import ValidationError
from airledger.functions.sql import (
    all_matching_labels,
    all_present,
    explode_records,
    aliased_columns,
    text,
)
from airledger.operators.combining import KeySet, union_all
from airledger.operators.enrichment import flag_orphan_codes
from airledger.schemas import (
    DATE_COLUMNS,
    DELAY_CAUSES,
    FLIGHT_KEY,
    FOREIGN_KEYS,
    LENGTH_LIMITS,
    NAME_COLUMNS,
    REQUIRED_COLUMNS,
)

# Columns that keys, names and KPIs depend on.
ESSENTIAL_COLUMNS = {
    "flights": (*DATE_COLUMNS, *REQUIRED_COLUMNS["flights"], "cancelled"),
    **{
        lookup_name: ("iata_code", name_column)
        for lookup_name, name_column in NAME_COLUMNS.items()
    },
}

# Foreign key violation conditions, evaluated on the output of ``flag_orphan_codes``.
ORPHAN_RULES = {f"orphan:{column}": f"unlisted_{column}" for column in FOREIGN_KEYS}


def length_rules(table_name: str) -> dict[str, str]:
    """Map each length rule of a source table to its SQL violation condition."""
    return {
        f"length:{column}": f"length({column}) > {limit}"
        for column, limit in LENGTH_LIMITS[table_name].items()
    }


def require_columns(
    table_name: str, columns: Iterable[str], required: Iterable[str]
) -> None:
    """Raise ``ValidationError`` if a required column is missing, ignoring the case of ``columns``."""
    missing = sorted(set(required) - {column.lower() for column in columns})
    if missing:
        raise ValidationError(
            f"{table_name} lacks the required columns {', '.join(missing)}"
        )


def require_non_empty(table_name: str, df: DataFrame) -> None:
    """Raise ``ValidationError`` if the table is empty."""
    if df.isEmpty():
        raise ValidationError(f"{table_name} has no rows")


def require_not_null(table_name: str, df: DataFrame, column: str) -> None:
    """Raise ``ValidationError`` if the column contains nulls."""
    if not df.filter(f"{column} IS NULL").isEmpty():
        raise ValidationError(f"{table_name} has a null {column}")


def require_unique_codes(airlines: DataFrame, airports: DataFrame) -> None:
    """Raise ``ValidationError`` if a lookup table has duplicate codes, which would cause join fan-out."""
    duplicate = find_duplicate_keys(
        _union_lookup_codes(airlines, airports), ["code_list", "code"]
    ).first()
    if duplicate:
        raise ValidationError(
            f"{duplicate.code_list} lists the code {duplicate.code!r} {duplicate.occurrences} times"
        )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], extra_aggs: Mapping[str, str] | None = None
) -> DataFrame:
    """Return duplicate non-null keys with their ``occurrences`` and any extra aggregates."""
    agg_exprs = aliased_columns({"occurrences": "count(*)", **(extra_aggs or {})})
    return (
        df.filter(all_present(keys))
        .groupBy(*keys)
        .agg(*agg_exprs)
        .filter("occurrences > 1")
    )


def aggregate_per_column(
    df: DataFrame, metrics: Mapping[str, Mapping[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate multiple columns in one pass and unpivot the result to one row per ``column_name``.

    ``metrics`` maps each column to its named aggregates; all columns must use the same metric names.
    """
    agg_exprs = {
        f"{column}__{name}": expr
        for column, exprs in metrics.items()
        for name, expr in exprs.items()
    }
    records = [
        {"column_name": text(column)} | {name: f"{column}__{name}" for name in exprs}
        for column, exprs in metrics.items()
    ]
    return (
        df.groupBy(*by)
        .agg(*aliased_columns(agg_exprs))
        .selectExpr(*by, explode_records(records))
    )


def _union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        report.selectExpr(f"{text(name)} AS table_name", "*")
        for name, report in reports.items()
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row and column counts as control totals."""
    return _union_reports(
        {
            name: df.selectExpr(
                "count(*) AS row_count", f"{len(df.columns)} AS column_count"
            )
            for name, df in tables.items()
        }
    )


def count_nulls(
    tables: Mapping[str, DataFrame],
    columns: Mapping[str, Sequence[str]] = ESSENTIAL_COLUMNS,
) -> DataFrame:
    """Count nulls in the given columns of each table."""

    def build_metrics(column: str) -> dict[str, str]:
        return {"total_rows": "count(*)", "violations": f"count(*) - count({column})"}

    reports = {
        name: aggregate_per_column(df, {c: build_metrics(c) for c in columns[name]})
        for name, df in tables.items()
    }
    return _union_reports(reports).selectExpr("*", "violations = 0 AS passed")


def count_length_violations(
    tables: Mapping[str, DataFrame],
    limits: Mapping[str, Mapping[str, int]] = LENGTH_LIMITS,
) -> DataFrame:
    """Report the violation count and maximum length for each column with a length limit."""

    def build_metrics(column: str, limit: int) -> dict[str, str]:
        return {
            "length_limit": f"{limit:d}",
            "violations": f"count_if(length({column}) > {limit:d})",
            "max_length": f"max(length({column}))",
        }

    return _union_reports(
        {
            name: aggregate_per_column(
                df,
                {
                    column: build_metrics(column, limit)
                    for column, limit in limits[name].items()
                },
            )
            for name, df in tables.items()
        }
    )


def _union_lookup_codes(airlines: DataFrame, airports: DataFrame) -> DataFrame:
    return union_all(
        df.selectExpr(
            f"{text(name)} AS code_list",
            "iata_code AS code",
            f"{NAME_COLUMNS[name]} IS NOT NULL AS has_name",
        )
        for name, df in {"airlines": airlines, "airports": airports}.items()
    )


def _count_flights_by_code(flights: DataFrame) -> DataFrame:
    """Count flights per foreign key column and code, so lookups join to distinct codes instead of flights."""
    records = [
        {"column_name": text(column), "code_list": text(lookup_name), "code": column}
        for column, lookup_name in FOREIGN_KEYS.items()
    ]
    return (
        flights.groupBy(*FOREIGN_KEYS)
        .count()
        .selectExpr("count", explode_records(records))
        .groupBy("column_name", "code_list", "code")
        .agg(*aliased_columns({"flights": "sum(count)"}))
    )


def find_orphan_codes(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return the codes missing from the lookup tables, with the number of flights referencing each."""
    code_counts = _count_flights_by_code(flights).filter("code IS NOT NULL")
    orphans = code_counts.join(
        _union_lookup_codes(airlines, airports), ["code_list", "code"], "anti"
    )
    return orphans.selectExpr("column_name", "code", "flights AS violations")


def compute_enrichment_coverage(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """For each name lookup, count the enriched flights and break down the rest by failure reason."""
    outcomes = {
        "total_rows": "true",
        "null_code": "code IS NULL",
        "unlisted_code": "code IS NOT NULL AND has_name IS NULL",
        "unnamed_code": "NOT has_name",
        "named": "has_name",
    }
    metrics = {
        f"{column}_name": {
            outcome: f"coalesce(sum(if(column_name = {text(column)} AND {condition}, flights, 0)), 0)"
            for outcome, condition in outcomes.items()
        }
        for column in FOREIGN_KEYS
    }
    code_counts = _count_flights_by_code(flights).join(
        _union_lookup_codes(airlines, airports), ["code_list", "code"], "left"
    )
    return aggregate_per_column(code_counts, metrics).selectExpr(
        "*", "named > 0 AS passed"
    )


def find_duplicate_flights(flights: DataFrame) -> DataFrame:
    """Return duplicate flight keys and flag those with conflicting records.

    Comparing records shuffles full rows, and duplicates are rare. A first pass therefore finds duplicate
    key hashes; if there are few enough to broadcast, only the matching rows are compared.
    """
    hashed = flights.filter(all_present(FLIGHT_KEY)).selectExpr(
        "*", f"xxhash64({', '.join(FLIGHT_KEY)}) AS _hash"
    )
    duplicate_hashes = KeySet(find_duplicate_keys(hashed, ["_hash"]).select("_hash"))
    return (
        duplicate_hashes.narrow(hashed)
        .groupBy(*flights.columns)
        .count()
        .groupBy(*FLIGHT_KEY)
        .agg(
            *aliased_columns(
                {
                    "occurrences": "sum(count)",
                    "versions": "count(*)",
                    "conflicting": "count(*) > 1",
                }
            )
        )
        .filter("occurrences > 1")
    )


def count_delay_cause_mismatches(flights: DataFrame) -> DataFrame:
    """Count flights per airline whose five delay causes are incomplete or do not sum to the arrival delay."""
    metrics = {
        "checked": "count(*)",
        "incomplete": "count_if(gap IS NULL)",
        "mismatched": "count_if(gap > 0)",
        "max_gap": "max(gap)",
    }
    return (
        flights.filter(
            f"arrival_delay IS NOT NULL AND coalesce({', '.join(DELAY_CAUSES)}) IS NOT NULL"
        )
        .selectExpr(
            "airline", f"abs({' + '.join(DELAY_CAUSES)} - arrival_delay) AS gap"
        )
        .groupBy("airline")
        .agg(*aliased_columns(metrics))
    )


def with_rule_violations(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Add a ``reasons`` column listing the violated length and foreign key rules, empty for valid flights."""
    reasons = all_matching_labels(length_rules("flights") | ORPHAN_RULES)
    return flag_orphan_codes(flights, airlines, airports).selectExpr(
        *flights.columns, f"{reasons} AS reasons"
    )


def build_constraint_report(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Report violation counts for all relational constraints by table, check and column.

    Each table is scanned once for all its row-level rules. ``column_name`` is null for table-level checks.
    """
    tables = {"flights": flights, "airlines": airlines, "airports": airports}
    for name, df in tables.items():
        require_columns(
            name, df.columns, {*REQUIRED_COLUMNS[name], *LENGTH_LIMITS[name]}
        )
    tables["flights"] = flag_orphan_codes(
        flights,
        airlines.select("iata_code").distinct(),
        airports.select("iata_code").distinct(),
    )

    def build_table_report(name: str, df: DataFrame) -> DataFrame:
        checks = {"non_empty:": "bigint(count(*) = 0)"}
        if name in NAME_COLUMNS:
            checks["primary_key:iata_code"] = (
                "count(iata_code) - count(DISTINCT iata_code)"
            )
            rules = {
                f"null:{column}": f"{column} IS NULL"
                for column in ESSENTIAL_COLUMNS[name]
            }
        else:
            rules = ORPHAN_RULES
        checks |= {
            rule: f"count_if({condition})"
            for rule, condition in (rules | length_rules(name)).items()
        }
        records = [{"rule": text(rule), "violations": f"`{rule}`"} for rule in checks]
        return df.agg(*aliased_columns(checks)).selectExpr(explode_records(records))

    return _union_reports(
        {name: build_table_report(name, df) for name, df in tables.items()}
    ).selectExpr(
        "table_name",
        "split_part(rule, ':', 1) AS check_name",
        "nullif(split_part(rule, ':', 2), '') AS column_name",
        "violations",
    )
