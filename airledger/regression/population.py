"""Select the flights and columns used in the delay regression."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airledger.functions.flights import CONFIRMED_FLOWN
from airledger.functions.sql import all_present
from airledger.operators.cleaning import coerce_numeric, drop_incomplete
from airledger.operators.sampling import parquet_row_id_exprs, sample_exact
from airledger.sources.csv import CsvLines

TARGET = "arrival_delay"
KNOWN_AT_DEPARTURE = ("departure_delay", "distance")
PREDICTORS = (
    *KNOWN_AT_DEPARTURE,
    "air_system_delay",
    "airline_delay",
    "weather_delay",
    "late_aircraft_delay",
    "security_delay",
)
MODEL_COLUMNS = (TARGET, *PREDICTORS)


def select_population(flights: DataFrame) -> DataFrame:
    """Select the model columns for flights that arrived, adding ``has_causes`` and ``complete`` flags."""
    return flights.filter(f"{CONFIRMED_FLOWN} AND {TARGET} IS NOT NULL").selectExpr(
        *MODEL_COLUMNS,
        "air_system_delay IS NOT NULL AS has_causes",
        f"{all_present(MODEL_COLUMNS)} AS complete",
    )


def select_complete_cases(
    flights: DataFrame, columns: Sequence[str] = MODEL_COLUMNS, keep: Sequence[str] = ()
) -> DataFrame:
    """Select non-cancelled flights with no missing values in ``columns``; ``keep`` lists pass-through columns."""
    return flights.filter(f"{CONFIRMED_FLOWN} AND {all_present(columns)}").selectExpr(
        *keep, *columns
    )


def parse_complete_cases(lines_df: DataFrame) -> DataFrame:
    """Parse complete cases of non-cancelled flights from raw CSV lines. Non-numeric fields count as missing."""
    columns = ("cancelled", *MODEL_COLUMNS)
    numeric_df = coerce_numeric(CsvLines.of(lines_df).fields(columns), columns)
    return drop_incomplete(
        numeric_df.filter(CONFIRMED_FLOWN).selectExpr(*MODEL_COLUMNS)
    )


def sample_complete_cases(
    flights: DataFrame,
    size: int = 100_000,
    inspected: int = 5_000,
    seed: int = 0,
    row_id_exprs: Sequence[str] = (),
) -> DataFrame:
    """Sample complete cases uniformly for single-machine analysis, flagging a subset with ``inspect``.

    The models in this package do not require sampling. The default ``row_id_exprs`` assume a Parquet source.
    """
    row_id_exprs = row_id_exprs or parquet_row_id_exprs(flights)
    candidates_df = select_complete_cases(
        flights, keep=[f"struct({', '.join(row_id_exprs)}) AS identity"]
    )
    return sample_exact(candidates_df, size, ["identity"], seed).selectExpr(
        *MODEL_COLUMNS, f"draw_no <= {inspected:d} AS inspect"
    )
