"""Enrich flights with airline and airport names from the lookup tables."""

from pyspark.sql import DataFrame

from airledger.operators.combining import join_lookup
from airledger.schemas import FLIGHTS, FOREIGN_KEYS, Columns

# Enriched flight schema, in column order. Columns not in FLIGHTS are strings from the lookup tables.
ENRICHED_COLUMNS: Columns = {
    name: FLIGHTS.get(name, "string")
    for name in (
        "year",
        "month",
        "day",
        "origin_airport",
        "origin_airport_name",
        "origin_city",
        "origin_state",
        "destination_airport",
        "destination_airport_name",
        "airline_name",
        "departure_delay",
        "arrival_delay",
        "cancelled",
        "cancellation_reason",
        "distance",
        "air_system_delay",
        "airline_delay",
        "weather_delay",
        "late_aircraft_delay",
        "security_delay",
    )
}
ENRICHED_NAME_COLUMNS = tuple(f"{column}_name" for column in FOREIGN_KEYS)


def enrich_flights(
    flights: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Return one row per flight with airline, origin and destination details. Supports streaming DataFrames.

    ``keep`` lists extra columns of ``flights`` to pass through, placed before the enriched columns.
    """
    origin_columns = {
        "origin_airport_name": "airport",
        "origin_city": "city",
        "origin_state": "state",
    }
    flights = join_lookup(flights, "airline", airlines, {"airline_name": "airline"})
    flights = join_lookup(flights, "origin_airport", airports, origin_columns)
    flights = join_lookup(
        flights,
        "destination_airport",
        airports,
        {"destination_airport_name": "airport"},
    )
    return flights.selectExpr(*keep, *ENRICHED_COLUMNS)


def flag_orphan_codes(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Add an ``unlisted_<column>`` flag per foreign key, true if the code is non-null and not in its lookup table.

    Codes must be unique within each lookup table. Supports streaming DataFrames.
    """
    lookup_tables = {"airlines": airlines, "airports": airports}
    joined_df = flights
    for column, table_name in FOREIGN_KEYS.items():
        joined_df = join_lookup(
            joined_df, column, lookup_tables[table_name], {f"_listed_{column}": "true"}
        )
    flag_exprs = [
        f"{column} IS NOT NULL AND _listed_{column} IS NULL AS unlisted_{column}"
        for column in FOREIGN_KEYS
    ]
    return joined_df.selectExpr(*flights.columns, *flag_exprs)
