"""Schemas, keys and constraints for the flight data."""

from collections.abc import Mapping

from airledger.functions.sql import quote_identifier

Columns = Mapping[str, str]
"""Mapping of column names to Spark SQL types, in table order."""

FLIGHTS: Columns = {
    "year": "smallint",
    "month": "smallint",
    "day": "smallint",
    "day_of_week": "smallint",
    "airline": "string",
    "flight_number": "bigint",
    "tail_number": "string",
    "origin_airport": "string",
    "destination_airport": "string",
    "scheduled_departure": "int",
    "departure_time": "double",
    "departure_delay": "double",
    "taxi_out": "double",
    "wheels_off": "double",
    "scheduled_time": "double",
    "elapsed_time": "double",
    "air_time": "double",
    "distance": "double",
    "wheels_on": "double",
    "taxi_in": "double",
    "scheduled_arrival": "int",
    "arrival_time": "double",
    "arrival_delay": "double",
    "diverted": "smallint",
    "cancelled": "smallint",
    "cancellation_reason": "string",
    "air_system_delay": "double",
    "security_delay": "double",
    "airline_delay": "double",
    "late_aircraft_delay": "double",
    "weather_delay": "double",
}
AIRLINES: Columns = {"iata_code": "string", "airline": "string"}
AIRPORTS: Columns = {
    "iata_code": "string",
    "airport": "string",
    "city": "string",
    "state": "string",
    "country": "string",
    "latitude": "double",
    "longitude": "double",
}
SOURCES: Mapping[str, Columns] = {
    "flights": FLIGHTS,
    "airlines": AIRLINES,
    "airports": AIRPORTS,
}

# A report is a flight record received after the initial load: a new flight, a correction or a redelivery.
REPORTS: Columns = {
    "record_id": "bigint",
    "batch_no": "int",
    "received_at": "timestamp",
    **FLIGHTS,
}
FILE_LINES: Columns = {"file_name": "string", "line_no": "bigint", "line": "string"}
DELIVERY_LINES: Columns = {"delivery_id": "bigint", **FILE_LINES}
SERIES: Columns = {"unique_id": "string", "ds": "date", "y": "double"}

DATE_COLUMNS = ("year", "month", "day")
ROUTE_COLUMNS = ("origin_airport", "destination_airport")
FLIGHT_KEY = (*DATE_COLUMNS, "airline", "flight_number", "origin_airport")
DELAY_CAUSES = (
    "air_system_delay",
    "security_delay",
    "airline_delay",
    "late_aircraft_delay",
    "weather_delay",
)

# The lookup table referenced by each foreign key in flights, and the name column of each lookup table.
FOREIGN_KEYS = {
    "airline": "airlines",
    "origin_airport": "airports",
    "destination_airport": "airports",
}
NAME_COLUMNS = {"airlines": "airline", "airports": "airport"}

# A source is rejected if any of these columns is missing.
REQUIRED_COLUMNS = {
    "flights": ("airline", "flight_number", "origin_airport", "destination_airport"),
    "airlines": ("iata_code", "airline"),
    "airports": ("iata_code", "airport", "city", "state"),
}

# Maximum string lengths in the relational model, in code points.
LENGTH_LIMITS = {
    "flights": {
        "airline": 2,
        "tail_number": 10,
        "origin_airport": 5,
        "destination_airport": 5,
        "cancellation_reason": 1,
    },
    "airlines": {"iata_code": 2, "airline": 100},
    "airports": {
        "iata_code": 5,
        "airport": 200,
        "city": 100,
        "state": 2,
        "country": 50,
    },
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(
        f"{quote_identifier(name)} {data_type}" for name, data_type in columns.items()
    )


def get_numeric_columns(columns: Columns) -> Columns:
    """Return the numeric (non-string) columns of a source schema."""
    return {
        name: data_type for name, data_type in columns.items() if data_type != "string"
    }
