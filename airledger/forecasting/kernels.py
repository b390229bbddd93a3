"""Vectorized NumPy kernels that run time series recursions inside Spark tasks.

A forecaster's recursion is the one step that Spark SQL cannot compile: its lambdas are interpreted, and are
more than ten times slower than NumPy. Each model therefore has a small kernel that iterates over time once for
a whole Arrow batch of series. Candidate generation, model selection and all other logic stay in Spark.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from airledger import forecasting

# Pickle kernels by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(forecasting)

Fields = dict[str, np.ndarray]

_SERIES_PER_PANEL = 2048
_PANEL_LENGTH_STEP = 16
_FINITE_DIFF_STEP = 1e-6
_CONVERGENCE_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Panel:
    """A batch of series with one row per month and one column per series, aligned to end in the last row.

    Shorter series are padded with leading zeros, where the ``observed`` mask is false.
    """

    values: np.ndarray
    observed: np.ndarray

    @property
    def series(self) -> np.ndarray:
        """The column index of each series."""
        return np.arange(self.values.shape[1])

    @property
    def months(self) -> np.ndarray:
        """The length of each series."""
        return self.observed.sum(axis=0)

    @property
    def first(self) -> np.ndarray:
        """The first value of each series."""
        return self.values[-self.months, self.series]

    @property
    def peak(self) -> np.ndarray:
        """The maximum absolute value of each series, used for scaling; 1 for an all-zero series."""
        return np.where(self.values.any(axis=0), np.abs(self.values).max(axis=0), 1)


def _to_numpy(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        return _to_numpy(values.flatten()).reshape(len(values), -1).T
    return values.to_numpy(zero_copy_only=False)


def _to_arrow(values: np.ndarray) -> pa.Array:
    if values.ndim == 1:
        return pa.array(values)
    return pa.FixedSizeListArray.from_arrays(values.T.ravel(), len(values)).cast(
        pa.list_(pa.float64())
    )


def _iter_panels(series: pa.ListArray) -> Iterator[tuple[np.ndarray, Panel]]:
    """Yield ``(row_indices, panel)`` pairs, bucketing series by length to limit padding."""
    lengths = _to_numpy(series.value_lengths())
    padded_lengths = lengths + -lengths % _PANEL_LENGTH_STEP
    for padded_length in np.unique(padded_lengths):
        bucket_indices = np.flatnonzero(padded_lengths == padded_length)
        for start in range(0, len(bucket_indices), _SERIES_PER_PANEL):
            row_indices = bucket_indices[start : start + _SERIES_PER_PANEL]
            observed = np.arange(padded_length, 0, -1)[:, None] <= lengths[row_indices]
            values = np.zeros(observed.shape)
            values.T[observed.T] = _to_numpy(series.take(row_indices).flatten())
            yield row_indices, Panel(values, observed)


def run_kernel(
    kernel: Callable[..., Fields],
    return_schema: str,
    series_column: str,
    *arg_columns: str,
) -> Column:
    """Apply ``kernel`` to the array column ``series_column`` as an Arrow UDF, returning a ``return_schema`` struct.

    The kernel receives a ``Panel`` followed by one array per column in ``arg_columns``, and returns a dict of
    struct fields. In all inputs and outputs, the last axis indexes the series.
    """

    def process_batch(series_array: pa.Array, *arg_arrays: pa.Array) -> pa.Array:
        positions, results = [], []
        for row_indices, panel in _iter_panels(series_array):
            # Ignore floating-point warnings: a trial that overflows is rejected as no improvement.
            with np.errstate(all="ignore"):
                fields = kernel(
                    panel,
                    *(_to_numpy(column.take(row_indices)) for column in arg_arrays),
                )
            positions.append(row_indices)
            results.append(
                pa.StructArray.from_arrays(
                    [_to_arrow(field) for field in fields.values()], list(fields)
                )
            )
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(positions)))

    return arrow_udf(process_batch, f"struct<{return_schema}>")(
        series_column, *arg_columns
    )


def _levenberg_marquardt_step(
    jacobian: np.ndarray,
    residuals: np.ndarray,
    damping: np.ndarray,
    can_move: np.ndarray,
) -> np.ndarray:
    """Compute a Levenberg-Marquardt step per series, freezing parameters that are blocked by a bound.

    ``can_move`` holds two masks: whether each parameter can decrease, and whether it can increase.
    """
    gradient = np.einsum("skt,st->sk", jacobian, residuals)
    blocked = ~np.where(gradient > 0, *can_move) | ~np.isfinite(gradient)
    jacobian[blocked], gradient[blocked] = 0, 0
    identity = np.eye(gradient.shape[1])
    hessian = (
        jacobian @ jacobian.transpose(0, 2, 1) * (1 + damping[:, None, None] * identity)
        + 1e-30 * identity
    )
    return -np.linalg.solve(hessian, gradient[..., None])[..., 0]


def least_squares(
    residual_fn: Callable[..., np.ndarray],
    param_specs: Sequence[Sequence],
    *data: np.ndarray,
) -> np.ndarray:
    """Solve a bounded least-squares problem for each series, vectorized across all series.

    ``param_specs`` gives each parameter's initial value, lower bound and upper bound, either shared or per
    series; equal bounds fix the parameter. ``residual_fn(params, *data)`` receives the columns of the series
    that have not converged yet, and returns a column of residuals for each.
    """

    def evaluate(params: np.ndarray, series_idx: np.ndarray) -> np.ndarray:
        return residual_fn(
            params.T.copy(), *(array.take(series_idx, axis=-1) for array in data)
        ).T.copy()

    n_series = data[0].shape[-1]
    best, lower, upper = (
        np.column_stack([np.full(n_series, spec[k], float) for spec in param_specs])
        for k in range(3)
    )
    residuals = evaluate(best, np.arange(n_series))
    cost = np.square(residuals).sum(axis=1)
    damping = np.full(n_series, 1e-2)
    active = np.flatnonzero(
        np.isfinite(cost) & (cost > 0) & (lower < upper).any(axis=1)
    )
    # Each iteration either lowers a series' cost by a minimum fraction or raises its damping, so the loop terminates.
    while len(active):
        current = best[active]
        low = lower[active]
        high = upper[active]
        row_idx, param_idx = np.nonzero(low < high)
        perturbed = evaluate(
            current[row_idx] + _FINITE_DIFF_STEP * np.eye(len(param_specs))[param_idx],
            active[row_idx],
        )
        jacobian = np.zeros((*current.shape, residuals.shape[1]))
        jacobian[row_idx, param_idx] = (
            perturbed - residuals[active[row_idx]]
        ) / _FINITE_DIFF_STEP

        step = _levenberg_marquardt_step(
            jacobian,
            residuals[active],
            damping[active],
            np.array([current > low, current < high]),
        )
        trial = np.clip(current + step, low, high)
        trial_residuals = evaluate(trial, active)
        trial_cost = np.square(trial_residuals).sum(axis=1)
        cost_reduction = 1 - trial_cost / cost[active]
        accepted = cost_reduction > 0
        improved = active[cost_reduction > 0]
        best[improved], residuals[improved], cost[improved] = (
            trial[accepted],
            trial_residuals[accepted],
            trial_cost[accepted],
        )
        damping[active] = np.where(
            accepted, np.maximum(damping[active] / 5, 1e-6), damping[active] * 10
        )
        converged = (
            (np.abs(cost_reduction) < _CONVERGENCE_TOLERANCE)
            | (damping[active] >= 1e5)
            | (cost[active] <= 1e-24)
        )
        active = active[~converged]
    return best.T
