"""Model selection over DataFrames with one row per series and candidate model.

Each candidate's ``fit.mse`` is its training error, computed on the series scaled to a peak of 1.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airledger.operators.ordering import top_n_per_group

MIN_MONTHS = 9

# Errors below this floor are floating-point noise. Treating them as ties selects the simplest exact fit.
TRAINING_ERROR = "greatest(fit.mse, 1e-16D)"


def aicc(num_observations: str, num_parameters: str) -> str:
    """Return the corrected Akaike information criterion (AICc) of a candidate's ``fit``, up to a per-series constant.

    ``num_parameters`` excludes the error variance and must be at most ``num_observations - 3``.
    """
    n = f"({num_observations})"
    k = f"({num_parameters} + 1)"
    return f"{n} * ln({TRAINING_ERROR}) + 2 * {k} * {n} / ({n} - {k} - 1)"


def select_best_candidates(candidates: DataFrame, criteria: Sequence[str]) -> DataFrame:
    """Select the first candidate per series in ascending ``criteria`` order. Failed fits (NaN) sort last."""
    return top_n_per_group(
        candidates, ["series_key"], [expr(c) for c in criteria], 1
    ).drop("place")
