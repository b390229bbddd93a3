"""SQL expressions for statistics over numeric arrays, for data stored as one series per row."""

from pyspark.sql import DataFrame

from airledger.functions.sql import explode_records


def with_computed_columns(df: DataFrame, **expressions: str) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    The optimizer inlines ordinary column expressions into the filters and lambdas that use them, where they
    would be re-evaluated for every array element. Wrapping them in a generator prevents this inlining.
    """
    return df.selectExpr("*", explode_records([expressions]))


def total(values: str, term: str = "v") -> str:
    """Return the sum of ``term`` over the array, with each element bound to ``v``."""
    return f"aggregate({values}, 0D, (so_far, v) -> so_far + {term})"


def mean(values: str, term: str = "v") -> str:
    """Return the mean of ``term`` over the array, or null if it is empty."""
    return f"try_divide({total(values, term)}, size({values}))"


def median(values: str) -> str:
    """Return the median of a non-empty array."""
    median_expr = "(ranked[(size(ranked) - 1) DIV 2] + ranked[size(ranked) DIV 2]) / 2"
    return f"transform(array(sort_array({values})), ranked -> {median_expr})[0]"


def centred(values: str) -> str:
    """Subtract the array's mean from each element."""
    return f"transform(array({mean(values)}), centre -> transform({values}, v -> v - centre))[0]"


def _lagged_pairs(values: str, lag: int | str, pair_expr: str) -> str:
    num_pairs = f"greatest(size({values}) - {lag}, 0)"
    later = f"slice({values}, {lag} + 1, {num_pairs})"
    earlier = f"slice({values}, 1, {num_pairs})"
    return f"zip_with({later}, {earlier}, (later, earlier) -> {pair_expr})"


def differences(values: str, lag: int = 1) -> str:
    """Return the lagged differences ``values[t] - values[t - lag]``."""
    return _lagged_pairs(values, lag, "later - earlier")


def lagged_product(values: str, lag: int | str) -> str:
    """Return the sum of the lagged products ``values[t] * values[t - lag]``."""
    return total(_lagged_pairs(values, lag, "later * earlier"))


def is_non_constant(values: str) -> str:
    """Return a predicate that is true if the array has more than one distinct value."""
    return f"(array_min({values}) < array_max({values}))"


def slope(values: str, count: str) -> str:
    """Return the least-squares slope of the first ``count`` elements (at least two) against their index."""
    moments = (
        f"transform(slice({values}, 1, {count}), (y, t) -> (2 * t + 1 - {count}) * y)"
    )
    return f"(6 * {total(moments)} / (pow({count}, 3) - {count}))"
