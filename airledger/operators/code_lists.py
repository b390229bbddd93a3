"""Reconcile flights with their code lists: diff list versions and map unlisted numeric codes to IATA codes."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from airledger.functions.sql import (
    all_matching_labels,
    all_present,
    explode_records,
    first_matching_label,
    aliased_columns,
    text,
)
from airledger.operators.combining import join_lookup, union_all
from airledger.runtime import checkpoint
from airledger.schemas import NAME_COLUMNS, ROUTE_COLUMNS, SOURCES

_TIMETABLE_SLOT_KEY = ("airline", "flight_number", "scheduled_departure")
_FIVE_DIGITS = text(r"\A[0-9]{5}\z")


def numeric_code_mapping(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Map each unlisted five-digit ``numeric_code`` to a ``listed_code``, with its ``votes`` and ``all_votes``.

    A timetable slot is an airline, flight number, scheduled departure and route side (origin or destination). A slot
    with both a numeric and a listed code, on any dates, counts as one vote for that pair. A match requires a strict
    majority of the numeric code's votes; otherwise ``listed_code`` is null and ``votes`` is the top candidate's count.
    """
    slot_codes = flights.selectExpr(
        *_TIMETABLE_SLOT_KEY,
        explode_records(
            {"side": text(column), "code": column} for column in ROUTE_COLUMNS
        ),
    ).distinct()
    flagged_df = join_lookup(
        slot_codes, "code", airports.select("iata_code").distinct(), {"listed": "true"}
    )
    codes = checkpoint(flagged_df.filter(f"listed OR code RLIKE {_FIVE_DIGITS}"))
    numeric_codes = codes.filter("listed IS NULL").selectExpr(
        *_TIMETABLE_SLOT_KEY, "side", "code AS numeric_code"
    )
    # Codes are distinct within a slot, so the join fan-out is bounded by the number of airports.
    candidates = codes.filter(
        f"listed AND {all_present(_TIMETABLE_SLOT_KEY)}"
    ).selectExpr(*_TIMETABLE_SLOT_KEY, "side", "code")
    votes = union_all(
        [numeric_codes.join(candidates, [*_TIMETABLE_SLOT_KEY, "side"]), numeric_codes]
    )
    return (
        votes.groupBy("numeric_code", "code")
        .agg(*aliased_columns({"slots": "count(code)"}))
        .groupBy("numeric_code")
        .agg(
            *aliased_columns(
                {
                    "listed_code": "if(2 * max(slots) > sum(slots), max_by(code, slots), NULL)",
                    "votes": "max(slots)",
                    "all_votes": "sum(slots)",
                }
            )
        )
    )


def with_repaired_codes(flights: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace resolved numeric origin and destination codes, counting each row's replacements in ``repaired_codes``."""
    resolved_codes = mapping.filter("listed_code IS NOT NULL").withColumnRenamed(
        "numeric_code", "iata_code"
    )
    joined_df = flights
    for column in ROUTE_COLUMNS:
        joined_df = join_lookup(
            joined_df, column, resolved_codes, {f"_{column}": "listed_code"}
        )
    select_exprs = (
        f"coalesce(_{name}, {name}) AS {name}" if name in ROUTE_COLUMNS else name
        for name in flights.columns
    )
    return joined_df.selectExpr(
        *select_exprs,
        " + ".join(f"int(_{column} IS NOT NULL)" for column in ROUTE_COLUMNS)
        + " AS repaired_codes",
    )


def _flights_per_code(flights: DataFrame) -> DataFrame:
    """Count the flights that reference each code, and how many of them use it as their origin."""
    code_refs = explode_records(
        [
            {"table_name": "'airlines'", "iata_code": "airline", "is_origin": "false"},
            {
                "table_name": "'airports'",
                "iata_code": "origin_airport",
                "is_origin": "true",
            },
            {
                "table_name": "'airports'",
                "iata_code": "nullif(destination_airport, origin_airport)",
                "is_origin": "false",
            },
        ]
    )
    count_aggs = aliased_columns(
        {"flights": "count(*)", "departures": "count_if(is_origin)"}
    )
    return (
        flights.selectExpr(code_refs)
        .groupBy("table_name", "iata_code")
        .agg(*count_aggs)
    )


def _diff_code_list(table_name: str, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    def any_changed(columns: Iterable[str]) -> str:
        return " OR ".join(
            [
                "false",
                *(
                    f"NOT old.{c} <=> new.{c}"
                    for c in columns
                    if c in SOURCES[table_name]
                ),
            ]
        )

    change_conditions = {
        "added": "old IS NULL",
        "removed": "new IS NULL",
        "changed": any_changed(SOURCES[table_name]),
        "unchanged": "true",
    }
    changed_columns = all_matching_labels(
        {column: any_changed([column]) for column in SOURCES[table_name]}
    )
    old_df = old_df.selectExpr("iata_code", "struct(*) AS old")
    new_df = new_df.selectExpr("iata_code", "struct(*) AS new")
    return old_df.join(new_df, "iata_code", "full").selectExpr(
        f"{text(table_name)} AS table_name",
        "iata_code",
        f"{first_matching_label(change_conditions)} AS change",
        f"if(old IS NULL OR new IS NULL, '', {changed_columns}) AS changed_columns",
        *(
            f"{version}.{NAME_COLUMNS[table_name]} AS {version}_name"
            for version in ("old", "new")
        ),
        f"{any_changed(['city', 'state'])} AS moved",
    )


def diff_code_list_versions(
    flights: DataFrame,
    old_tables: Mapping[str, DataFrame],
    new_tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Diff two versions of ``airlines`` and ``airports`` by code, and count the flights whose Gold rows are affected.

    A name change affects every flight that references the code; a city or state change affects only departures.
    """
    diff_df = union_all(
        _diff_code_list(name, old_tables[name], new_tables[name])
        for name in NAME_COLUMNS
    )
    affected_expr = "CASE WHEN NOT old_name <=> new_name THEN flights WHEN moved THEN departures END"
    return diff_df.join(
        _flights_per_code(flights), ["table_name", "iata_code"], "left"
    ).selectExpr(
        *diff_df.drop("moved").columns,
        f"coalesce({affected_expr}, 0) AS affected_flights",
    )
