"""DuckDB SQL fragments shared by the ``_SQL`` constants."""

from collections.abc import Iterable

from airledger.schemas import DELAY_CAUSES, FLIGHT_KEY, FLIGHTS, Columns

FLIGHT_COLUMNS = ", ".join(FLIGHTS)
KEY_COLUMNS = ", ".join(FLIGHT_KEY)
FLOWN = "coalesce(cancelled, 0) <> 1"
ALL_RECORDS = (
    f"(SELECT * FROM flights UNION ALL SELECT {FLIGHT_COLUMNS} FROM flight_batches)"
)


def all_not_null(columns: str) -> str:
    """Build a predicate requiring all of the comma-separated columns to be non-null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns.split(", "))


LATEST_REPORTS = f"""(
    SELECT * FROM flight_batches WHERE {all_not_null(KEY_COLUMNS)}
    QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY received_at DESC, record_id DESC) = 1)"""


def _round_half_even(expr: str) -> str:
    scaled = f"(({expr}) * 100)"
    return f"coalesce(if(abs({scaled} - trunc({scaled})) = 0.5, 2 * round({scaled} / 2), round({scaled})) / 100 + 0, 0)"


def divide_half_up(numerator: str, denominator: str) -> str:
    """Build SQL that divides integers, rounding to two decimals (half away from zero) in integer arithmetic."""
    hundredths = f"(200 * abs({numerator})::HUGEINT + {denominator}) // (2 * nullif({denominator}, 0))"
    return f"(sign({numerator}) * ({hundredths}))::DOUBLE / 100"


def _flown_sum(column: str) -> str:
    return f"coalesce(sum({column}) FILTER ({FLOWN}), 0)"


_FLOWN_FLIGHTS = f"nullif(count(flight_number) FILTER ({FLOWN}), 0)"
_ALL_CAUSES = " + ".join(map(_flown_sum, DELAY_CAUSES))
_ON_TIME = f"count(*) FILTER ({FLOWN} AND arrival_delay <= 15)"
_METRIC_EXPRS = {
    "total_flights": "count(flight_number)",
    "total_departures": "count(flight_number)",
    "total_delayed": "count(*) FILTER (departure_delay > 0)",
    "total_cancelled": "count(*) FILTER (cancelled = 1)",
    "flown_flights": f"count(flight_number) FILTER ({FLOWN})",
    "on_time_count": _ON_TIME,
    "sum_departure_delay": _flown_sum("departure_delay"),
    "sum_arrival_delay": _flown_sum("arrival_delay"),
    "sum_weather_delay": _flown_sum("weather_delay"),
    "sum_all_causes": _ALL_CAUSES,
    "avg_departure_delay": _round_half_even(
        f"{_flown_sum('departure_delay')} / {_FLOWN_FLIGHTS}"
    ),
    "avg_arrival_delay": _round_half_even(
        f"{_flown_sum('arrival_delay')} / {_FLOWN_FLIGHTS}"
    ),
    "on_time_pct": _round_half_even(f"({_ON_TIME} / {_FLOWN_FLIGHTS}) * 100"),
    "pct_weather_delay": _round_half_even(
        f"({_flown_sum('weather_delay')} / nullif({_ALL_CAUSES}, 0)) * 100"
    ),
}
DAILY_KPIS = "total_flights, total_delayed, total_cancelled, avg_departure_delay, avg_arrival_delay"
MONTHLY_KPIS = (
    "total_flights, total_delayed, total_cancelled, avg_arrival_delay, on_time_pct"
)
AIRPORT_KPIS = "total_delayed, total_cancelled, avg_departure_delay, pct_weather_delay"


def metrics_sql(metrics: str) -> str:
    """Build a select list of aggregate expressions for the comma-separated metrics."""
    return ", ".join(
        f"{_METRIC_EXPRS[metric]} AS {metric}" for metric in metrics.split(", ")
    )


def kpi_table_sql(source: str, keys: str, metrics: str) -> str:
    """Build a query that aggregates ``metrics`` by ``keys``, excluding rows with a null key."""
    return f"SELECT {keys}, {metrics_sql(metrics)} FROM {source} WHERE {all_not_null(keys)} GROUP BY {keys}"


def union_kpi_tables_sql(source: str) -> str:
    """Build a query that computes and unions the three Silver KPI tables."""
    return f"""
    SELECT table_name, year, month, day, airline, origin_airport, {DAILY_KPIS}, on_time_pct, pct_weather_delay
    FROM (
        SELECT 'flights_daily' AS table_name, * FROM ({kpi_table_sql(source, "year, month, day", DAILY_KPIS)})
        UNION ALL BY NAME
        SELECT 'flights_monthly' AS table_name, * FROM ({kpi_table_sql(source, "month, airline", MONTHLY_KPIS)})
        UNION ALL BY NAME
        SELECT 'flights_by_airport' AS table_name, *
        FROM ({kpi_table_sql(source, "origin_airport", f"total_flights, {AIRPORT_KPIS}")}))"""


def enriched_flights_sql(source: str, leading: str = "") -> str:
    """Build a query that joins ``source`` to the lookup tables and selects the Gold columns."""
    return f"""
    SELECT {leading} year, month, day, origin_airport, o.airport AS origin_airport_name, o.city AS origin_city,
           o.state AS origin_state, destination_airport, d.airport AS destination_airport_name,
           a.airline AS airline_name, departure_delay, arrival_delay, cancelled, cancellation_reason, distance,
           air_system_delay, airline_delay, weather_delay, late_aircraft_delay, security_delay
    FROM {source} f
    LEFT JOIN airlines a ON a.iata_code = f.airline
    LEFT JOIN airports o ON o.iata_code = origin_airport
    LEFT JOIN airports d ON d.iata_code = destination_airport"""


NUMBER_PATTERN = r"' *[+-]?[0-9]+(\.[0-9]+)? *'"
_SPLIT_FIELDS = """[if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
             FOR f IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)]"""


def csv_headers(table: str, file_key: str = "file_name") -> str:
    """Build a subquery that parses each file's header into the list column ``names``."""
    return f"(SELECT {file_key}, [lower(n) FOR n IN {_SPLIT_FIELDS}] AS names FROM {table} WHERE line_no = 1)"


def csv_text(table: str, columns: Iterable[str], file_key: str = "file_name") -> str:
    """Build a subquery that extracts ``columns`` as strings from each data line, with null for missing values."""
    select_list = ", ".join(
        f"fields[list_position(names, '{column}')] AS {column}" for column in columns
    )
    return f"""(
        SELECT {file_key}, line_no, {select_list}
        FROM (SELECT *, [if(v IN ('', 'NA', 'N/A', 'NaN', 'NULL'), NULL, v) FOR v IN {_SPLIT_FIELDS}] AS fields
              FROM {table} WHERE line_no > 1 AND replace(line, ' ', '') <> '')
        JOIN {csv_headers(table, file_key)} USING ({file_key}))"""


def csv_value(column: str, data_type: str) -> str:
    """Build an expression that casts a ``csv_text`` column to ``data_type``, with null for invalid values."""
    if data_type == "string":
        return column
    if data_type == "double":
        return f"if(regexp_full_match({column}, {NUMBER_PATTERN}), TRY_CAST({column} AS DOUBLE), NULL)"
    return rf"TRY_CAST(nullif(regexp_extract({column}, '^ *([+-]?[0-9]+)(\.0+)? *$', 1), '') AS {data_type})"


def csv_values(columns: Columns) -> str:
    """Build a select list that casts ``csv_text`` columns to their declared types."""
    return ", ".join(
        f"{csv_value(column, data_type)} AS {column}"
        for column, data_type in columns.items()
    )


def csv_violations(columns: Columns, limits: dict[str, int]) -> str:
    """Build a predicate matching ``csv_text`` rows with a value that fails to cast or exceeds its length limit."""
    type_violations = [
        f"({c} IS NOT NULL AND {csv_value(c, data_type)} IS NULL)"
        for c, data_type in columns.items()
    ]
    return " OR ".join(
        type_violations
        + [
            f"coalesce(length({column}), 0) > {limit}"
            for column, limit in limits.items()
        ]
    )
