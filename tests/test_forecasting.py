"""Check fixed-form models against reference implementations, and auto models on known series and holdout accuracy."""

import datetime
import re
from collections import defaultdict

import numpy as np
import pytest

from airledger import schemas
from airledger.forecasting import arima, evaluation, series
from airledger.forecasting.arima import auto_arima
from airledger.forecasting.baselines import simple_smoothing
from airledger.forecasting.ets import auto_ets
from airledger.forecasting.kernels import least_squares
from airledger.forecasting.seasonality import with_seasonal_pattern
from airledger.forecasting.theta import auto_theta
from airledger.queries import forecasts as queries
from airledger.sources.dataset import read_table
from tests.awkward import make_monthly_rows
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
    get_sample_data_dir,
    table,
)

approx = pytest.approx
Z = 1.6448536270
CUTOFF = datetime.date(2015, 9, 1)
STEPS = np.arange(1, 10)
AUTO_MODEL_PATTERNS = {
    queries.forecast_auto_ets: r"[AM],(N|A|Ad),[NAM]",
    queries.forecast_auto_arima: r"\([0-5],[0-2],[0-5]\)\([0-2],[01],[0-2]\)(\+c)?",
    queries.forecast_auto_theta: r"(dynamic_)?(standard|optimized)",
}


def load_filled_series(data_dir, min_months):
    """Load each monthly series, zero-filled through December 2015. The last three months are the holdout."""
    points = defaultdict(dict)
    for name, ds, y in connect_duckdb(data_dir).sql("FROM traffic_series").fetchall():
        points[name][(ds.year - 2015) * 12 + ds.month] = y or 0.0
    filled = {
        name: np.array([observed.get(m, 0.0) for m in range(min(observed), 13)])
        for name, observed in points.items()
    }
    return {
        name: values for name, values in filled.items() if len(values) - 3 >= min_months
    }


def group_by_series(df):
    return dict(list(df.toPandas().sort_values("step").groupby("unique_id")))


def exponential_smoothing(y, alpha, level):
    sse = 0.0
    for value in y:
        sse = sse + (value - level) ** 2
        level = level + alpha * (value - level)
    return sse, level


def fit_fixed_models(y):
    """Return the best alpha from a grid search, its SSE, and a nine-step forecast for each model."""
    alphas = np.arange(10, 100) / 100
    sse, levels = exponential_smoothing(y - y[0], alphas, 0.0)
    best_idx = np.flatnonzero(sse <= sse.min() + 1e-9 * (1 + sse.min()))[0]
    alpha = alphas[best_idx]
    level = levels[best_idx] + y[0]
    slope = np.polyfit(np.arange(len(y)), y - y[0], 1)[0]
    theta = level + slope / 2 * (STEPS - 1 + (1 - (1 - alpha) ** len(y)) / alpha)
    return (
        alpha,
        sse[best_idx],
        {
            "random_walk": np.full(9, y[-1]),
            "smoothing": np.full(9, level),
            "theta": theta,
        },
    )


def compute_holdout_errors(values):
    errors = {
        model: abs(yhat[:3] - values[-3:]).mean()
        for model, yhat in fit_fixed_models(values[:-3])[2].items()
    }
    return errors, min(
        model for model, error in errors.items() if error <= min(errors.values()) + 1e-9
    )


def test_standard_theta_matches_reference(spark, data_dir):
    observed = load_filled_series(data_dir, 3)
    result = group_by_series(queries.forecast_standard_theta(spark, data_dir))
    assert result.keys() == observed.keys()
    for name, rows in result.items():
        y = observed[name][:-3]
        alpha, sse, forecasts = fit_fixed_models(y)
        assert set(rows.alpha) == {alpha}
        assert list(rows.yhat) == approx(forecasts["theta"], rel=1e-10, abs=1e-9)
        assert list(rows.hi_90 - rows.yhat) == approx(
            Z * np.sqrt(sse / (len(y) - 1) * (1 + (STEPS - 1) * alpha**2))
        )
        assert (rows.ds.iloc[0], rows.ds.iloc[-1]) == (
            datetime.date(2015, 10, 1),
            datetime.date(2016, 6, 1),
        )


@pytest.mark.parametrize("scale", ["sf0.1", None], ids=["sample", "awkward"])
def test_simple_smoothing_finds_global_minimum(spark, awkward_data, scale):
    input_dir = get_sample_data_dir(scale) if scale else awkward_data
    observed = load_filled_series(input_dir, 3)
    result = group_by_series(queries.forecast_simple_smoothing(spark, input_dir))
    assert result.keys() == observed.keys()
    for name, rows in result.items():
        y, (alpha, initial_level, reported_sse) = (
            observed[name][:-3],
            rows[["alpha", "initial_level", "sse"]].iloc[0],
        )
        sse, level = exponential_smoothing(y, alpha, initial_level)
        # SSE is quadratic in the initial level, so three evaluations determine its minimum for each alpha.
        sse_low, sse_mid, sse_high = (
            exponential_smoothing(
                y - y[0], np.linspace(0.0001, 0.9999, 3000), trial_level
            )[0]
            for trial_level in (-100.0, 0.0, 100.0)
        )
        min_sse = np.min(
            sse_mid
            - (sse_high - sse_low) ** 2 / (8 * (sse_high + sse_low - 2 * sse_mid))
        )
        assert 0.0001 <= alpha <= 0.9999
        assert (
            reported_sse == approx(sse, rel=1e-8, abs=1e-9)
            and sse <= min_sse * 1.001 + 1e-9
        )
        assert list(rows.yhat) == approx([level] * 9, rel=1e-10, abs=1e-9)
        assert list(rows.yhat - rows.lo_90) == approx(
            Z * np.sqrt(sse / (len(y) - 2) * (1 + (STEPS - 1) * alpha**2))
        )


def test_holdout_mae_matches_reference(spark, data_dir):
    expected = []
    for name, values in sorted(load_filled_series(data_dir, 3).items()):
        errors, best_model = compute_holdout_errors(values)
        expected += [
            (name, model, approx(error, abs=1e-6), model == best_model)
            for model, error in errors.items()
        ]
    assert collect_sorted_rows(queries.forecast_mae(spark, data_dir)) == expected


def test_backtest_matches_reference(spark, data_dir):
    errors = defaultdict(list)
    for name, values in load_filled_series(data_dir, 3).items():
        for n in range(max(len(values) - 14, 3), len(values) - 2):
            for model, yhat in fit_fixed_models(values[:n])[2].items():
                for step in (1, 2, 3):
                    errors[name, model, step].append(
                        abs(values[n + step - 1] - yhat[step - 1])
                    )
    expected = [
        (*key, len(fold_errors), approx(np.mean(fold_errors), abs=1e-6))
        for key, fold_errors in sorted(errors.items())
    ]
    assert collect_sorted_rows(queries.forecast_backtest(spark, data_dir)) == expected


def test_route_outlook_matches_reference(spark, data_dir):
    counts = defaultdict(lambda: np.zeros(12))
    for *route, month in (
        connect_duckdb(data_dir)
        .sql(
            """SELECT airline, origin_airport, destination_airport, month FROM flights
           WHERE year = 2015 AND month BETWEEN 1 AND 12 AND flight_number IS NOT NULL"""
        )
        .fetchall()
    ):
        if None not in route:
            counts[tuple(route)][month - 1] += 1
    expected = []
    for route, values in counts.items():
        errors, best_model = compute_holdout_errors(values)
        forecast = fit_fixed_models(values[:9])[2][best_model][3:]
        expected += [
            (*route, datetime.date(2016, m + 1, 1), best_model, errors[best_model], y)
            for m, y in enumerate(forecast)
        ]
    assert_same_rows(
        collect_sorted_rows(queries.route_traffic_outlook(spark, data_dir)), expected
    )


@pytest.mark.parametrize("query", AUTO_MODEL_PATTERNS)
def test_auto_models_beat_naive_baseline_with_calibrated_intervals(spark, query):
    input_dir = get_sample_data_dir("sf0.01")
    observed = load_filled_series(input_dir, 36)
    result = group_by_series(query(spark, input_dir))
    actual = np.array([values[-3:] for values in observed.values()])
    yhat, lower, upper = (
        np.array([result[name][c][:3] for name in observed])
        for c in ("yhat", "lo_90", "hi_90")
    )
    assert len(observed) >= 50
    assert (
        abs(actual - yhat).sum()
        <= 0.8 * abs(actual - [[values[-4]] for values in observed.values()]).sum()
    )
    assert 0.8 < np.mean((lower <= actual) & (actual <= upper)) < 0.98


@pytest.mark.parametrize("query", AUTO_MODEL_PATTERNS)
def test_auto_models_handle_edge_case_series(spark, awkward_data, query):
    observed = load_filled_series(awkward_data, 9)
    result = group_by_series(query(spark, awkward_data))
    assert result.keys() == observed.keys()
    for name, rows in result.items():
        [form] = set(rows.form)
        assert re.fullmatch(AUTO_MODEL_PATTERNS[query], form) and list(
            rows.step
        ) == list(STEPS)
        assert np.isfinite(rows[["lo_90", "yhat", "hi_90"]]).all(axis=None)
        assert rows.yhat.between(rows.lo_90, rows.hi_90).all()
        assert len(observed[name]) - 3 >= 24 or not re.search(
            r",[AM]$|\)\((?!0,0,0)", form
        )
        assert not form.endswith(",N,N") or rows.yhat.nunique() == 1
        assert form != "(0,1,0)(0,0,0)" or set(rows.yhat) == {observed[name][-4]}
    assert set(result["constant"].yhat) == {0.1} and set(result["all null"].yhat) == {0}
    assert list(result["line"].yhat[:3]) == approx(observed["line"][-3:], rel=0.01)
    assert list(result["seasonal"].yhat[:3]) == approx(
        observed["seasonal"][-3:], rel=0.1
    )


def test_seasonality_detection_matches_reference(spark, data_dir):
    def is_seasonal(y):
        if len(y) < 24 or np.ptp(y) == 0:
            return False
        acf = np.correlate(y - y.mean(), y - y.mean(), "full")[len(y) :] / (
            len(y) * y.var()
        )
        return abs(acf[11]) > Z * np.sqrt((1 + 2 * np.sum(acf[:11] ** 2)) / len(y))

    result = dict(
        collect_sorted_rows(
            queries.forecast_auto_theta(spark, data_dir).select("unique_id", "seasonal")
        )
    )
    assert result == {
        name: is_seasonal(values[:-3])
        for name, values in load_filled_series(data_dir, 9).items()
    }


def make_histories(spark, **values_by_series):
    rows = [
        row
        for name, history in values_by_series.items()
        for row in make_monthly_rows(name, list(history), CUTOFF)
    ]
    return series.build_histories(table(spark, schemas.SERIES, rows))


def test_decomposition_recovers_seasonality_from_trending_series(spark):
    seasonal_offsets = np.arange(12.0) - 5.5
    histories_df = make_histories(
        spark,
        trending=100 + 2 * np.arange(41) + seasonal_offsets[np.arange(-41, 0) % 12],
        short=range(23),
    )
    result = {
        row.series_key.unique_id: row
        for row in with_seasonal_pattern(histories_df).collect()
    }
    assert (result["trending"].offsets, result["trending"].strength) == (
        approx(seasonal_offsets),
        approx(1),
    )
    assert (
        result["short"].offsets,
        result["short"].factors,
        result["short"].strength,
    ) == ([0] * 12, None, 0)


def test_arima_recovers_known_processes(spark):
    noise = np.random.default_rng(5).normal(size=600)
    ar1 = np.zeros(600)
    for t in range(1, 600):
        ar1[t] = -0.7 * ar1[t - 1] + noise[t]
    histories_df = make_histories(spark, reverting=50 + ar1, wandering=noise.cumsum())
    result = {
        row.series_key.unique_id: row for row in auto_arima(histories_df).collect()
    }
    assert result["reverting"].yhat == approx(50 + ar1[-1] * (-0.7) ** STEPS, abs=0.3)
    assert result["reverting"].sd == approx(
        np.sqrt(np.cumsum(0.49 ** (STEPS - 1))), rel=0.1
    )
    assert result["wandering"].form[3] == "1"
    assert result["wandering"].sd == approx(np.sqrt(STEPS), rel=0.15)


def test_seasonal_order_search_requires_two_years_of_history(spark):
    values = np.tile(
        np.random.default_rng(2).normal(100, 20, 12), 3
    ) + np.random.default_rng(3).normal(0, 9, 36)
    search_states = arima._start_search(
        make_histories(spark, short=values[:23], enough=values[:30])
    ).collect()
    has_seasonal_orders = {
        row.series_key.unique_id: any(orders[2] or orders[3] for orders in row.untried)
        for row in search_states
    }
    assert has_seasonal_orders == {"short": False, "enough": True} and all(
        row.limits[:2] == [5, 5] for row in search_states
    )


def reference_theta_forecast(y, alpha, trend_weight, level, dynamic):
    """Return one-step-ahead fitted values for ``y``, then a nine-month forecast. Model parameters may be arrays."""
    history = [np.full(np.shape(alpha), value) for value in y]
    forecasts = []
    for t in range(len(y) + 9):
        trend_window = (
            (history[:t] if t > 1 else history[:1] * 2)
            if dynamic
            else history[: len(y)]
        )
        slope, intercept = np.polyfit(
            np.arange(1, len(trend_window) + 1), np.array(trend_window), 1
        )
        forecasts.append(
            level
            + trend_weight
            * (
                (1 - alpha) ** t * intercept
                + (1 - (1 - alpha) ** (t + 1)) / alpha * slope
            )
        )
        if t >= len(y):
            history.append(forecasts[-1])
        level = alpha * history[t] + (1 - alpha) * level
    return np.array(forecasts)


def test_auto_theta_matches_exhaustive_grid_search(spark):
    months = np.arange(20)
    noise = np.random.default_rng(4).normal(0, 6, (3, 20))
    observed = {
        "rising": 100 + 2 * months + noise[0],
        "level": 100 + noise[1],
        "falling": 100 - months + noise[2],
        "flattening": 100 * np.log1p(months) + 2 * noise[1],
    }
    alpha, trend_weight = (
        grid.ravel()
        for grid in np.meshgrid(np.linspace(0.1, 0.7, 121), np.linspace(0, 1, 101))
    )
    for row in auto_theta(make_histories(spark, **observed)).collect():
        y = observed[row.series_key.unique_id]
        candidates = []
        for dynamic in (False, True):
            errors = (
                y[:, None]
                - reference_theta_forecast(y, alpha, trend_weight, 0, dynamic)[:20]
            )
            level_decay = (1 - alpha) ** months[:, None]
            initial_level = (errors * level_decay).sum(axis=0) / (level_decay**2).sum(
                axis=0
            )
            forecasts = reference_theta_forecast(
                y, alpha, trend_weight, initial_level, dynamic
            )
            sse = ((y[:, None] - forecasts[:20]) ** 2).sum(axis=0)
            candidates.append((sse.min(), dynamic, forecasts[20:, sse.argmin()]))
        _, dynamic, expected = min(candidates)
        assert (row.form.startswith("dynamic"), row.yhat) == (
            dynamic,
            approx(expected, rel=0.005),
        )


def test_auto_ets_without_trend_or_seasonality_matches_simple_smoothing(spark):
    rng = np.random.default_rng(6)
    histories_df = make_histories(
        spark, drifting=rng.normal(size=80).cumsum() + rng.normal(size=80) - 20
    )
    ets_fit = auto_ets(histories_df).first()
    ses_fit = simple_smoothing(histories_df).first()
    assert ets_fit.form == "A,N,N"
    assert (ets_fit.yhat, ets_fit.sd) == (
        approx(ses_fit.yhat, rel=1e-3),
        approx(ses_fit.sd, rel=1e-2),
    )


def test_least_squares_respects_bounds_and_fixed_parameters():
    x = np.linspace(0, 1, 20)[:, None]
    y = 3 * np.exp(np.array([0.5, 2.0, 0.5]) * x)
    param_ranges = [(1, np.array([-9, -9, 1]), np.array([9, 9, 1])), (0, -1, 1)]
    scale, rate = least_squares(
        lambda p, values: values - p[0] * np.exp(p[1] * x), param_ranges, y
    )
    assert (scale[0], rate[0], rate[1], scale[2]) == approx((3, 0.5, 1, 1))


def test_least_squares_converges_from_distant_initial_guess():
    # Convergence is slow because each iteration moves the parameter by only about one.
    ((estimate,),) = least_squares(
        lambda p, values: values - np.exp(p[0]), [(150, -200, 200)], np.ones((1, 1))
    )
    assert estimate == approx(0, abs=1e-6)


def test_forecasts_are_independent_of_future_values_and_other_series(
    spark, awkward_data
):
    def collect_forecasts(df):
        comparison_df = evaluation.compare_selected_models(df).where(
            "unique_id LIKE 's%'"
        )
        return collect_sorted_rows(comparison_df.drop("actual", "mae", "best"))

    full_df = read_table(spark, awkward_data, "traffic_series")
    train_df = full_df.where(f"ds <= DATE '{CUTOFF}'")
    assert_same_rows(
        collect_forecasts(train_df.where("unique_id LIKE 's%'")),
        collect_forecasts(full_df),
    )


def test_national_forecast_evaluates_models_and_saves_results(
    spark, data_dir, saved_model
):
    counts_sql = "SELECT month, count(flight_number) FROM flights WHERE airline IS NOT NULL GROUP BY month"
    counts = dict(connect_duckdb(data_dir).sql(counts_sql).fetchall())
    observed = np.array([counts.get(month, 0) for month in range(1, 13)])
    result = (
        queries.run_traffic_forecast(spark, data_dir)
        .toPandas()
        .sort_values(["model", "step"])
    )
    assert list(result.model.unique()) == ["arima", "ets", "theta"]
    for _, rows in result.groupby("model"):
        assert list(rows.phase) == ["holdout"] * 3 + ["future"] * 6
        assert list(rows.actual.dropna()) == list(observed[9:])
        assert list(rows.mae) == approx([abs(rows.yhat[:3] - observed[9:]).mean()] * 9)
        assert (
            observed[:9].min() - np.ptp(observed[:9])
            <= rows.yhat.iloc[0]
            <= observed[:9].max() + np.ptp(observed[:9])
        )
    assert set(result.model[result.best]) == {result.model[result.mae.idxmin()]}

    wide_pdf = saved_model("traffic_forecast_wide").toPandas().sort_values("ds")
    assert list(wide_pdf.ets_lo_90) == list(result.lo_90[result.model == "ets"])
    assert saved_model("traffic_models").where("form IS NOT NULL").count() == 3


def test_forecasts_series_at_all_aggregation_levels(spark, awkward_data):
    monthly_df = queries.monthly_series(spark, awkward_data)
    forecasts_df = series.explode_forecasts(
        simple_smoothing(series.build_histories(monthly_df))
    ).where("step = 1")
    assert collect_sorted_rows(
        forecasts_df.select("level", "unique_id")
    ) == collect_sorted_rows(monthly_df.select("level", "unique_id").distinct())


def test_supports_custom_horizon(spark):
    horizon = series.Horizon(datetime.date(2014, 12, 1), steps=14, holdout=12, level=80)
    series_df = table(
        spark, schemas.SERIES, make_monthly_rows("repeating", list(range(1, 13)) * 5)
    )
    result = evaluation.compare_selected_models(series_df, horizon).toPandas()
    assert len(result) == 3 * 14 and {"lo_80", "hi_80"} < set(result.columns)
    assert list(result.yhat) == approx([ds.month for ds in result.ds], abs=1e-6)
