"""Test the delay models against brute-force NumPy reference implementations."""

import math
from statistics import NormalDist
from types import SimpleNamespace

import numpy as np
import pytest

from airledger.functions.distributions import student_critical_value, student_p_value
from airledger.queries import regression as queries
from airledger.regression import classifier, diagnostics, robust
from airledger.regression.population import MODEL_COLUMNS, PREDICTORS
from airledger.schemas import DELAY_CAUSES
from airledger.sources.dataset import read_table
from tests.support import (
    DEFAULT_FLIGHT,
    make_flights_df,
    query_to_pandas,
    collect_sorted_rows,
    get_sample_data_dir,
    table,
    write_data_dir,
)

approx = pytest.approx
RESIDUAL_QUERIES = (
    queries.ols_inference,
    queries.ols_predict,
    queries.ols_diagnostics,
    queries.ols_durbin_watson,
    queries.residual_qq,
    queries.approx_residual_qq,
    queries.ols_fit_bands,
)


def add_intercept(features):
    return np.column_stack([np.ones(len(features)), features]).astype(float)


def fit_least_squares(design, target):
    coefficients = np.linalg.lstsq(design, target)[0]
    return coefficients, target - design @ coefficients


def load_non_cancelled_flights(data_dir, columns):
    order_by = f"year, month, day, scheduled_departure, {', '.join(columns)}"
    return query_to_pandas(
        data_dir,
        f"SELECT {', '.join(columns)} FROM flights WHERE cancelled = 0 ORDER BY {order_by}",
    ).dropna()


@pytest.fixture
def truth(data_dir):
    values = load_non_cancelled_flights(data_dir, MODEL_COLUMNS).to_numpy(float)
    design = add_intercept(values[:, 1:])
    target = values[:, 0]
    coefficients, residuals = fit_least_squares(design, target)
    n, sse = len(target), residuals @ residuals
    return SimpleNamespace(
        design=design,
        target=target,
        coefficients=coefficients,
        residuals=residuals,
        n=n,
        sse=sse,
        r2=1 - sse / n / target.var(),
    )


def test_regression_job_saves_coefficients_intervals_and_predictions(
    spark, data_dir, truth, saved_model
):
    result = {
        row.term: row for row in queries.run_delay_regression(spark, data_dir).collect()
    }
    assert [result[term].coefficient for term in ("const", *PREDICTORS)] == approx(
        truth.coefficients
    )
    assert result["const"][2:] == approx(
        (truth.n, truth.r2, math.sqrt(truth.sse / truth.n))
    )
    assert saved_model("delay_coefficients").where("ci_low < ci_high").count() == 8
    assert saved_model("delay_predictions").count() == truth.n


def test_ols_inference_matches_numpy(spark, data_dir, truth):
    result = queries.ols_inference(spark, data_dir).toPandas()
    dof = truth.n - 8
    std_errors = np.sqrt(
        truth.sse / dof * np.diag(np.linalg.inv(truth.design.T @ truth.design))
    )
    assert list(result.term) == ["const", *PREDICTORS]
    assert list(result.std_error) == approx(std_errors)
    assert list(result.t_value) == approx(truth.coefficients / std_errors)
    assert list(result.p_value) == approx(
        [student_p_value(t, dof) for t in truth.coefficients / std_errors], abs=1e-9
    )
    assert list(result.ci_low) == approx(
        truth.coefficients - student_critical_value(0.95, dof) * std_errors
    )
    assert list(result.ci_high - result.coefficient) == approx(
        list(result.coefficient - result.ci_low)
    )


def test_ols_predictions_match_numpy(spark, data_dir, truth):
    result = queries.ols_predict(spark, data_dir).toPandas()
    assert list(result.prediction) == approx(
        add_intercept(result[list(PREDICTORS)]) @ truth.coefficients, abs=1e-8
    )
    assert sorted(result.residual) == approx(sorted(truth.residuals), abs=1e-8)


def test_scatter_sample_uses_model_fitted_on_all_rows(spark, data_dir, truth):
    points = collect_sorted_rows(queries.ols_scatter(spark, data_dir, points=60))
    assert len(points) == 60
    for actual, prediction, residual in points:
        assert prediction + residual == approx(actual)
        assert np.any((truth.target == actual) & np.isclose(truth.residuals, residual))


def test_ols_diagnostics_match_numpy(spark, data_dir, truth):
    n = truth.n
    r2 = truth.r2
    standardized = truth.residuals / truth.residuals.std()
    skew = np.mean(standardized**3)
    kurtosis = np.mean(standardized**4)
    log_likelihood = np.sum(
        -(standardized**2) / 2 - np.log(truth.residuals.std() * math.sqrt(2 * math.pi))
    )
    assert queries.ols_diagnostics(spark, data_dir).drop(
        "omnibus"
    ).first().asDict() == approx(
        {
            "n": n,
            "r2": r2,
            "adj_r2": 1 - (1 - r2) * (n - 1) / (n - 8),
            "f_statistic": r2 / 7 / ((1 - r2) / (n - 8)),
            "log_likelihood": log_likelihood,
            "aic": 16 - 2 * log_likelihood,
            "bic": 8 * math.log(n) - 2 * log_likelihood,
            "skew": skew,
            "kurtosis": kurtosis,
            "jarque_bera": n / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4),
            "condition_number": np.linalg.cond(truth.design),
        }
    )


def test_omnibus_z_scores_on_published_sample():
    # The weights of eleven men in Shapiro and Wilk (1965).
    weights = np.array([148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236])
    standardized = (weights - weights.mean()) / weights.std()
    assert diagnostics._skew_z(np.mean(standardized**3), 11) == approx(2.778857977)
    assert diagnostics._kurtosis_z(np.mean(standardized**4), 11) == approx(2.304823521)


def test_omnibus_z_scores_of_normal_samples_are_standard_normal():
    samples = np.random.default_rng(0).normal(size=(20_000, 60))
    samples = (samples - samples.mean(axis=1, keepdims=True)) / samples.std(
        axis=1, keepdims=True
    )
    for score_fn, power in [(diagnostics._skew_z, 3), (diagnostics._kurtosis_z, 4)]:
        z_scores = np.array(
            [score_fn(moment, 60) for moment in np.mean(samples**power, axis=1)]
        )
        assert (z_scores.mean(), z_scores.std()) == approx((0, 1), abs=0.02)
    assert diagnostics._skew_z(math.sqrt(6 / 10**12), 10**12) == approx(1)


def test_durbin_watson_across_partitions_and_arrow_batches(
    spark, data_dir, truth, settings
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    expected = np.sum(np.diff(truth.residuals) ** 2) / truth.sse
    assert queries.ols_durbin_watson(spark, data_dir).collect() == [
        (truth.n, approx(expected, rel=1e-9))
    ]


def test_ols_fit_bands_match_numpy(spark, data_dir, truth):
    predictions = truth.target - truth.residuals
    expected = []
    bands = 15 * np.floor((predictions + 0.5) / 15)
    for band in np.unique(bands):
        predicted, actual, residuals = (
            v[bands == band] for v in (predictions, truth.target, truth.residuals)
        )
        residual_stats = (
            residuals.min(),
            residuals.max(),
            np.sqrt(np.mean(residuals**2)),
        )
        target_range = truth.target.min(), truth.target.max()
        expected.append(
            approx(
                (
                    band,
                    len(actual),
                    predicted.mean(),
                    actual.mean(),
                    *residual_stats,
                    *target_range,
                )
            )
        )
    assert collect_sorted_rows(queries.ols_fit_bands(spark, data_dir)) == expected


def test_residual_qq_matches_reference_quantiles(spark, data_dir, truth, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result = queries.residual_qq(spark, data_dir).toPandas().sort_values("place")
    theoretical = np.array(
        [NormalDist().inv_cdf(rank / (truth.n + 1)) for rank in range(1, truth.n + 1)]
    )
    assert list(result.place) == list(range(1, truth.n + 1))
    assert list(result.residual) == approx(sorted(truth.residuals), abs=1e-8)
    assert list(result.theoretical) == approx(theoretical)
    assert list(result.reference_line) == approx(theoretical * truth.residuals.std())


def test_approx_residual_qq_is_within_rank_error_bound(spark, data_dir, truth):
    result = collect_sorted_rows(queries.approx_residual_qq(spark, data_dir))
    assert [row[0] for row in result] == list(range(1, 1000))
    for permille, theoretical, residual, reference_line in result:
        assert (
            np.sum(truth.residuals < residual - 1e-6)
            <= (permille / 1000 + 0.0005) * truth.n + 1
        )
        assert (
            np.sum(truth.residuals <= residual + 1e-6)
            >= (permille / 1000 - 0.0005) * truth.n - 1
        )
        assert (theoretical, reference_line / truth.residuals.std()) == approx(
            (NormalDist().inv_cdf(permille / 1000),) * 2
        )


def test_predictor_collinearity_matches_numpy(spark, data_dir, truth):
    for index, row in enumerate(
        queries.predictor_collinearity(spark, data_dir).collect(), start=1
    ):
        predictor = truth.design[:, index]
        _, residuals = fit_least_squares(
            np.delete(truth.design, index, axis=1), predictor
        )
        assert row.target_correlation == approx(
            np.corrcoef(predictor, truth.target)[0, 1]
        )
        assert row.vif == approx(predictor.var() / residuals.var())


def test_ols_cross_validation_matches_numpy(spark, data_dir):
    values = load_non_cancelled_flights(
        data_dir, ("month", "arrival_delay", "departure_delay", "distance")
    ).to_numpy(float)
    months = values[:, 0]
    target = values[:, 1]
    design = add_intercept(values[:, 2:])
    expected = []
    for month in np.unique(months):
        is_holdout = months == month
        errors = (
            target[is_holdout]
            - design[is_holdout]
            @ fit_least_squares(design[~is_holdout], target[~is_holdout])[0]
        )
        baseline_rmse = np.sqrt(
            np.mean((target[is_holdout] - target[~is_holdout].mean()) ** 2)
        )
        rmse = np.sqrt(np.mean(errors**2))
        mae = abs(errors).mean()
        expected.append(
            approx((month, sum(~is_holdout), sum(is_holdout), rmse, mae, baseline_rmse))
        )
    assert (
        collect_sorted_rows(queries.ols_cross_validation(spark, data_dir)) == expected
    )


def fit_huber_irls(design, target):
    weights = np.ones(len(target))
    for _ in range(5000):
        coefficients, _ = fit_least_squares(design * weights[:, None], target * weights)
        weights = np.sqrt(15 / np.maximum(abs(target - design @ coefficients), 15))
    return coefficients


def test_robust_regression_matches_huber_irls(spark, data_dir):
    values = load_non_cancelled_flights(
        data_dir, ("arrival_delay", "departure_delay", "distance")
    ).to_numpy(float)
    result = queries.robust_delay_regression(spark, data_dir).toPandas()
    expected = fit_huber_irls(add_intercept(values[:, 1:]), values[:, 0])
    assert list(result.coefficient) == approx(expected, rel=1e-7)
    assert set(result.n) == {len(values)}


def test_huber_fit_converges_when_all_ols_residuals_are_large(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(0, 100, 200).astype(float)
    y = 2 * x + rng.integers(-20, 20, 200) + np.where(np.arange(200) < 30, 100_000, 0)
    result = robust.fit_huber(
        table(spark, {"x": "double", "y": "double"}, zip(x, y)), "y", ["x"]
    )
    assert [row.coefficient for row in result.collect()] == approx(
        fit_huber_irls(add_intercept(x), y)
    )


def make_flights_with_delay_causes(count, **overrides):
    """Build flight records whose arrival delay equals the sum of their delay causes."""
    values = np.random.default_rng(2).integers(0, 90, (count, 7)).astype(float)
    rows = [DEFAULT_FLIGHT | dict(zip(PREDICTORS, row)) | overrides for row in values]
    return [
        row | {"arrival_delay": sum(row[cause] for cause in DELAY_CAUSES)}
        for row in rows
    ]


def test_perfect_fit_has_exact_coefficients_and_null_test_statistics(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, flights=make_flights_with_delay_causes(40))
    assert [row[1:] for row in queries.ols_inference(spark, data_dir).collect()] == [
        (value, 0, None, None, value, value) for value in (0, 0, 0, 1, 1, 1, 1, 1)
    ]
    assert queries.ols_diagnostics(spark, data_dir).first()[:-1] == (
        40,
        1,
        1,
        *[None] * 8,
    )
    assert queries.ols_durbin_watson(spark, data_dir).collect() == [(40, None)]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        make_flights_with_delay_causes(8),
        make_flights_with_delay_causes(40, distance=500.0),
    ],
    ids=["no rows", "eight rows", "constant column"],
)
def test_residual_queries_return_no_rows_for_degenerate_fit(spark, tmp_path, rows):
    data_dir = write_data_dir(tmp_path, flights=rows)
    assert [query(spark, data_dir).count() for query in RESIDUAL_QUERIES] == [0] * len(
        RESIDUAL_QUERIES
    )


def test_linearly_dependent_predictors_yield_null_or_empty_results(spark, tmp_path):
    rows = [
        row | {"distance": 3 * row["departure_delay"] + 1}
        for row in make_flights_with_delay_causes(40, security_delay=0.0)
    ]
    data_dir = write_data_dir(tmp_path, flights=rows)
    result = {
        row.predictor: row
        for row in queries.predictor_collinearity(spark, data_dir).collect()
    }
    null_vif_predictors = [name for name, row in result.items() if row.vif is None]
    assert null_vif_predictors == ["departure_delay", "distance", "security_delay"]
    assert [name for name, row in result.items() if row.target_correlation is None] == [
        "security_delay"
    ]
    assert queries.robust_delay_regression(spark, data_dir).count() == 0
    assert queries.ols_cross_validation(spark, data_dir).collect() == [
        (1, 0, 40, None, None, None)
    ]


def test_classifier_beats_base_rate_without_label_leakage(spark):
    data_dir = get_sample_data_dir("sf0.01")
    labeled = load_non_cancelled_flights(
        data_dir, ("month", "departure_delay", "arrival_delay")
    )
    scored = queries.late_arrival_classifier(spark, data_dir).toPandas()

    def log_loss(probability):
        return -np.log(np.where(scored.late, probability, 1 - probability)).mean()

    assert len(scored) == sum(labeled.month > 9)
    assert scored.p_late.between(0, 1, inclusive="neither").all()
    assert log_loss(scored.p_late) < 0.6 * log_loss(
        (labeled[labeled.month <= 9].arrival_delay > 15).mean()
    )

    flights_df = read_table(spark, data_dir, "flights")
    flipped_df = flights_df.selectExpr(
        "* EXCEPT (arrival_delay)",
        "if(month > 9, -1, 1) * arrival_delay AS arrival_delay",
    )
    assert sorted(
        classifier.score_later_months(flipped_df).toPandas().p_late
    ) == approx(sorted(scored.p_late))


@pytest.mark.parametrize(
    "outcomes", [[], [0, 5], [0, 5, 40, 90]], ids=["no rows", "one class", "separable"]
)
def test_classifier_scores_out_of_range_rows_with_degenerate_training_data(
    spark, outcomes
):
    train_rows = [
        {"departure_delay": delay, "arrival_delay": delay} for delay in outcomes
    ]
    holdout_rows = [
        {"month": 13, "departure_delay": delay, "arrival_delay": 0, "distance": 1e9}
        for delay in (-500, 5000)
    ]
    probabilities = [
        row.p_late
        for row in classifier.score_later_months(
            make_flights_df(spark, *train_rows, *holdout_rows)
        ).collect()
    ]
    assert len(probabilities) == 2 and all(
        0 < probability < 1 for probability in probabilities
    )


def test_classifier_distinguishes_delays_only_within_grid_range(spark):
    train_rows = [
        {"departure_delay": delay, "arrival_delay": 99 * (delay % 7 < delay / 100)}
        for delay in range(700)
    ]
    flights_df = make_flights_df(
        spark,
        *train_rows,
        *({"month": 10, "departure_delay": d, "arrival_delay": 0} for d in (200, 600)),
    )

    def predict_probabilities(grid):
        scored_df = classifier.score_later_months(flights_df, grid=grid)
        return [
            row[1]
            for row in collect_sorted_rows(
                scored_df.select("departure_delay", "p_late")
            )
        ]

    assert (
        np.diff(predict_probabilities(classifier.Grid())) == 0
        and np.diff(predict_probabilities(classifier.Grid(max_delay=700))) > 0.3
    )
