"""Validate the models against brute-force solutions, synthetic data with known structure, and held-out values."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesmart import schemas
from seriesmart.models import (
    adjustment,
    forecast,
    neighbours,
    patterns,
    queries,
    revisions,
    trend,
    withheld,
)
from seriesmart.models.kalman import StateSpace
from seriesmart.operators.sql import CURRENT_FACTS_CTE, POINTS_CTE
from seriesmart.operators.views import get_monthly_facts
from tests.support import (
    make_facts,
    frame,
    month,
    make_observations,
    make_points,
    run_sql,
)

TIME = np.arange(72)
SEASON = np.sin(TIME * np.pi / 6)


def _to_pandas(df, *sort_cols):
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def _median_relative_error(estimate, actual):
    return ((estimate - actual).abs() / actual).median()


def _center_and_normalize(rows):
    centered = rows - rows.mean(axis=1, keepdims=True)
    return centered / np.linalg.norm(centered, axis=1, keepdims=True)


def test_trend_matches_least_squares_solution(spark):
    rng = np.random.default_rng(1)
    series = {
        name: 1e6 + rng.normal(size=n).cumsum()
        for name, n in (("short", 24), ("mid", 30), ("gaps", 200))
    }
    series["gaps"][[1, 2, *range(40, 150), 198]] = np.nan
    series |= {"line": 3.0 - TIME, "too short": TIME[:23]}
    result = _to_pandas(trend.smooth_trend(make_points(spark, series)), "date")

    assert set(result["series"]) == set(series) - {"too short"}
    for name, group in result.groupby("series"):
        values = series[name]
        penalty = np.diff(np.eye(len(values)), 2, axis=0) * np.sqrt(
            trend.MONTHLY_SMOOTHING
        )
        design = np.vstack([np.eye(len(values))[~np.isnan(values)], penalty])
        expected = np.linalg.lstsq(
            design, np.r_[values[~np.isnan(values)], np.zeros(len(penalty))]
        )[0]
        np.testing.assert_allclose(group["trend"], expected, atol=1e-5, rtol=0)
        np.testing.assert_array_equal(group["data"], values)


def test_adjustment_recovers_synthetic_components(spark):
    rng = np.random.default_rng(2)
    seasonal_effect = SEASON * np.linspace(0.05, 0.15, 72)
    month_starts = np.array([month(n) for n in range(73)], dtype="datetime64[D]")
    weekdays = np.busday_count(month_starts[:-1], month_starts[1:])
    calendar_effect = 0.004 * (
        weekdays - 2.5 * (np.diff(month_starts).astype(int) - weekdays)
    )
    level = 100 * np.exp(0.002 * TIME) * np.where(TIME >= 40, 1.3, 1)
    synthetic = level * np.exp(
        seasonal_effect + calendar_effect + rng.normal(0, 0.002, 72)
    )
    synthetic[[20, 30, 55]] = synthetic[20] * 1000, 0, np.nan
    quarterly = np.where(TIME % 3 == 0, 10 * SEASON + rng.normal(0, 0.1, 72), np.nan)
    series = {
        "planted": synthetic,
        "quarterly": quarterly,
        "flat": np.full(40, 5.0),
        "too short": TIME[:20],
    }
    result = dict(
        list(
            _to_pandas(
                adjustment.model_based_adjustment(make_points(spark, series)), "date"
            ).groupby("series")
        )
    )

    assert {name for name, group in result.items() if group["is_modelled"].all()} == {
        "planted",
        "quarterly",
        "flat",
    }
    np.testing.assert_array_equal(result["too short"]["adjusted"], TIME[:20])
    components = result["planted"]
    is_observed = ~np.isnan(synthetic)
    np.testing.assert_allclose(
        np.log(components["seasonal"]), seasonal_effect[is_observed], atol=0.02
    )
    np.testing.assert_allclose(
        np.log(components["calendar"]), calendar_effect[is_observed], atol=0.004
    )
    np.testing.assert_allclose(components["trend"], level[is_observed], rtol=0.02)
    assert components["level_shift"].iloc[-1] == pytest.approx(1.3, rel=0.02)
    assert list(components["date"][components["outlier"] != 1]) == [
        month(20),
        month(30),
    ]
    assert not result["quarterly"]["is_multiplicative"].any()
    np.testing.assert_allclose(result["quarterly"]["adjusted"], 0, atol=0.4)
    np.testing.assert_allclose(result["flat"]["adjusted"], 5)


def test_adjustment_preserves_non_seasonal_series(spark):
    random_walks = 100 * np.exp(
        np.random.default_rng(6).normal(0, 0.01, (9, 72)).cumsum(axis=1)
    )
    points_df = make_points(
        spark, {str(i): values for i, values in enumerate(random_walks)}
    )
    result = _to_pandas(adjustment.model_based_adjustment(points_df))
    assert _median_relative_error(result["adjusted"], result["data"]) < 0.001


def test_long_series_is_adjusted_without_truncation(spark):
    long_series = np.tile(100 * np.exp(0.1 * SEASON[:12]), 150)
    result = _to_pandas(
        adjustment.model_based_adjustment(make_points(spark, {"long": long_series}))
    )
    np.testing.assert_allclose(
        result["adjusted"], np.full(len(long_series), 100), rtol=1e-4
    )


def test_level_shift_is_detected_at_any_position_in_long_series(spark):
    time = np.arange(602)
    baseline = 100 * np.exp(
        0.1 * np.sin(time * np.pi / 6) + np.random.default_rng(7).normal(0, 0.003, 602)
    )
    series = {
        str(start): baseline * np.where(time >= start, 1.5, 1)
        for start in (2, 301, 600)
    }
    result = _to_pandas(
        adjustment.model_based_adjustment(make_points(spark, series)), "date"
    )
    for start, group in result.groupby("series"):
        np.testing.assert_allclose(
            group["level_shift"], series[start] / baseline, rtol=0.01
        )


def test_kalman_smoother_matches_dense_gaussian_conditioning():
    rng = np.random.default_rng(8)
    time = np.r_[0, rng.integers(1, 4, 29).cumsum()].astype(float)
    values = rng.normal(size=30)
    regressor = rng.normal(size=30)
    time_deltas = np.diff(time, prepend=0)
    design = np.column_stack([np.ones(30), np.zeros(30), regressor])
    process_variance = np.vstack(
        [[9.0, 4.0, 2.0], np.outer(time_deltas[1:], [0.5, 0, 0.1])]
    )
    model = StateSpace(
        time_deltas[:, None],
        design[..., None],
        np.ones((30, 1)),
        process_variance[..., None],
        np.array([0.3]),
    )

    min_time = np.minimum.outer(time, time)
    lag = np.abs(np.subtract.outer(time, time))
    level_cov = (
        9
        + 4 * np.outer(time, time)
        + 0.5 * min_time
        + 0.3 * min_time**2 * (min_time / 3 + lag / 2)
    )
    precision = np.linalg.inv(
        level_cov + (2 + 0.1 * min_time) * np.outer(regressor, regressor) + np.eye(30)
    )
    smoothed = model.smooth(values[:, None])
    np.testing.assert_allclose(
        model.states(smoothed)[:, 0, 0], level_cov @ precision @ values, atol=1e-6
    )
    np.testing.assert_allclose(
        smoothed.level_information[:, 0], np.diag(np.tri(30).T @ precision @ np.tri(30))
    )
    deviance = (
        30 * np.log(values @ precision @ values) - np.linalg.slogdet(precision)[1]
    )
    np.testing.assert_allclose(model.deviance(values[:, None]), deviance)


def test_forecasts_use_full_history(spark):
    random_walk = np.exp(np.random.default_rng(9).normal(0, 0.01, 360).cumsum())
    series = {
        "whole": random_walk,
        "calmer youth": np.r_[np.ones(60), random_walk[60:]],
    }
    result = _to_pandas(
        forecast.forecast_series(make_points(spark, series), month(360))
    )
    interval_widths = (
        (result["upper_bound"] / result["lower_bound"]).groupby(result["series"]).mean()
    )
    assert interval_widths["calmer youth"] < interval_widths["whole"]


def test_forecasts_outperform_seasonal_naive_baseline(spark, medium_dir):
    result = _to_pandas(queries.forecast_series(spark, medium_dir))
    baseline_sql = f"""
        WITH {POINTS_CTE}
        SELECT series, (date + INTERVAL 12 MONTH)::DATE AS date, data AS year_before FROM positive p
        WHERE p.date BETWEEN '2019-10-01' AND '2022-09-01'
        QUALIFY count(*) OVER (PARTITION BY series) = 36 AND p.date >= '2021-10-01'
    """
    merged = result.merge(run_sql(baseline_sql, medium_dir).to_pandas(), how="outer")
    assert len(merged) == len(result) == merged["year_before"].count()
    assert (
        merged["forecast"].between(merged["lower_bound"], merged["upper_bound"]).all()
    )
    holdout = merged.dropna()
    assert _median_relative_error(
        holdout["forecast"], holdout["actual"]
    ) < 0.4 * _median_relative_error(holdout["year_before"], holdout["actual"])
    assert (
        0.7
        < holdout["actual"]
        .between(holdout["lower_bound"], holdout["upper_bound"])
        .mean()
        < 0.92
    )


def test_forecasts_ignore_future_points_and_single_outlier(spark):
    clean = 100 * np.exp(0.1 * SEASON)
    with_spike, with_zero = clean.copy(), clean.copy()
    with_spike[47], with_zero[30] = 1e5, 0
    series = {
        "clean": clean,
        "other future": np.r_[clean[:48], np.ones(5)],
        "spiked": with_spike,
        "broken": with_zero,
    }
    result = _to_pandas(forecast.forecast_series(make_points(spark, series), month(48)))
    forecasts = result.pivot(index="date", columns="series", values="forecast")
    assert list(forecasts) == ["clean", "other future", "spiked"]
    for name in forecasts:
        np.testing.assert_allclose(forecasts[name], clean[48:60], rtol=1e-6)


def test_predicted_revisions_outperform_first_estimate(spark, medium_dir):
    result = _to_pandas(queries.predict_revisions(spark, medium_dir))
    assert result["series"].is_unique and np.isfinite(result["predicted"]).all()
    holdout = result.dropna()
    assert _median_relative_error(
        holdout["predicted"], holdout["actual"]
    ) < 0.8 * _median_relative_error(holdout["first_estimate"], holdout["actual"])


@pytest.mark.parametrize(("n_series", "factor"), [(25, 1.02), (3, 10.0)])
def test_backtest_learns_revisions_of_any_size_with_last_run_held_out(
    spark, n_series, factor
):
    releases = [
        (1, 0, 100.0),
        (2, 0, 100 * factor),
        (2, 1, 200.0),
        (2, 2, -1.0),
        (3, 1, 999.0),
    ]
    rows = [
        (run_id, f"AA{n}", month(offset), value)
        for n in range(n_series)
        for run_id, offset, value in releases
    ]
    result = _to_pandas(
        revisions.backtest_revisions(
            make_observations(spark, *rows), frame(spark, schemas.DIM_SERIES)
        )
    )
    assert (
        len(result) == n_series
        and set(result["date"]) == {month(1)}
        and set(result["actual"]) == {999.0}
    )
    np.testing.assert_allclose(result["predicted"], 200 * factor, rtol=1e-4)


def test_withheld_value_estimates_outperform_linear_interpolation(spark, medium_dir):
    result = _to_pandas(queries.estimate_withheld_values(spark, medium_dir))
    interpolation_sql = f"""
        WITH {CURRENT_FACTS_CTE},
        monthly AS (
            SELECT *, year(date) * 12 + month(date) AS m, coalesce(isfinite(data) AND fact_id % 20 <> 0, false) AS ok
            FROM kept WHERE day(date) = 1 QUALIFY count(*) FILTER (ok) OVER (PARTITION BY series) >= 24),
        known AS (SELECT * FROM monthly WHERE ok)
        SELECT t.series, t.date, a.data + (b.data - a.data) * (t.m - a.m) / (b.m - a.m) AS line
        FROM monthly t ASOF JOIN known a ON a.series = t.series AND t.m > a.m
        ASOF JOIN known b ON b.series = t.series AND t.m < b.m WHERE NOT t.ok
    """
    merged = result.merge(
        run_sql(interpolation_sql, medium_dir).to_pandas(), how="outer"
    )
    assert len(merged) == len(result) == merged["line"].count()
    holdout = merged[merged["actual"] > 0]
    assert _median_relative_error(
        holdout["estimate"], holdout["actual"]
    ) < 0.85 * _median_relative_error(holdout["line"], holdout["actual"])


def test_held_out_values_do_not_leak_into_estimates(spark):
    values = 10 * SEASON
    values[[0, 40, 71]] = np.nan
    perturbed = np.where(TIME == 15, 1e9, values)
    facts_df = get_monthly_facts(
        make_facts(
            spark, {"honest": values, "tampered": perturbed, "zeros": values * 0}
        )
    )
    result_df = withheld.estimate_withheld_values(
        facts_df, frame(spark, schemas.DIM_SERIES), F.col("date") == month(15)
    )
    estimates = _to_pandas(result_df).pivot(
        index="date", columns="series", values="estimate"
    )
    assert list(estimates.index) == [month(15), month(40)]
    np.testing.assert_array_equal(estimates["tampered"], estimates["honest"])
    np.testing.assert_allclose(estimates["honest"], 10 * SEASON[[15, 40]], atol=0.01)
    np.testing.assert_array_equal(estimates["zeros"], 0)


def test_nearest_neighbours_approximate_exact_search_with_many_duplicates(spark):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(12, 36))
    clustered = centroids[rng.integers(12, size=700)] + rng.normal(0, 0.7, (700, 36))
    scaled_copies = np.outer(rng.uniform(1, 9, 500), centroids[0])
    vectors = _center_and_normalize(
        np.vstack([clustered, rng.normal(size=(300, 36)), scaled_copies])
    )
    vectors_df = frame(
        spark,
        "series string, vector array<double>",
        [(str(n), vector) for n, vector in enumerate(vectors)],
    )
    neighbours_df = neighbours.nearest_neighbours(
        vectors_df, k=5, tolerance=0.02, recall=0.97, bucket_size=100
    )
    result = (
        _to_pandas(neighbours_df)
        .astype({"series": int, "neighbour": int})
        .sort_values(["series", "rank_no"])
    )

    exact_corr = vectors @ vectors.T
    np.fill_diagonal(exact_corr, -np.inf)
    assert list(result["rank_no"]) == [1, 2, 3, 4, 5] * len(vectors)
    assert not result.duplicated(["series", "neighbour"]).any()
    np.testing.assert_allclose(
        result["correlation"],
        exact_corr[result["series"], result["neighbour"]],
        atol=1e-9,
    )
    approximation_error = (
        -np.sort(-exact_corr, axis=1)[:, :5].ravel() - result["correlation"]
    )
    assert (approximation_error <= 0.02).mean() > 0.94


def test_similar_series_returns_all_pairs_for_small_input(spark):
    rng = np.random.default_rng(4)
    series = {name: np.exp(rng.normal(size=37)) for name in "abc"}
    series |= {"steady": np.exp(0.01 * TIME[:37]), "short": series["a"][:36]}
    result = _to_pandas(
        neighbours.similar_series(make_points(spark, series), month(0), month(36))
    )
    assert len(result) == 6
    for row in result.itertuples():
        log_diffs = np.diff(np.log([series[row.series], series[row.neighbour]]))
        assert row.correlation == pytest.approx(np.corrcoef(log_diffs)[0, 1])


def test_clusters_are_compact_and_report_distance_to_centroid(spark, medium_dir):
    medians_sql = f"""
        WITH {POINTS_CTE}
        SELECT a.series, month(a.date) AS month, median(ln(a.data / b.data)) AS change
        FROM positive a JOIN positive b ON a.series = b.series AND a.month_no = b.month_no + 1
        GROUP BY ALL HAVING count(*) >= 3
    """
    profiles = (
        run_sql(medians_sql, medium_dir)
        .to_pandas()
        .pivot(index="series", columns="month", values="change")
        .dropna()
    )
    profiles = profiles.div(np.linalg.norm(profiles, axis=1), axis=0).dropna()
    result = _to_pandas(queries.cluster_seasonal_profiles(spark, medium_dir), "series")

    assert list(result["series"]) == list(profiles.index) and set(
        result["cluster_no"]
    ) == set(range(5))
    centroids = profiles.groupby(result["cluster_no"].to_numpy()).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        result["distance"], distances[result.index, result["cluster_no"]], atol=1e-9
    )
    assert (distances.argmin(axis=1) == result["cluster_no"]).mean() >= 0.99
    assert (result["distance"] ** 2).sum() < 0.5 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()


def test_series_with_same_peak_month_share_a_cluster(spark):
    series = {
        f"{peak} {scale}": scale * (3 + np.roll(SEASON, peak))
        for peak in range(0, 10, 2)
        for scale in (1, 50)
    }
    ineligible_series = {
        "flat": np.ones(72),
        "negative": SEASON - 2,
        "too short": 3 + SEASON[:30],
    }
    result = _to_pandas(
        patterns.cluster_seasonal_profiles(
            make_points(spark, series | ineligible_series)
        ),
        "series",
    )
    assert list(result["series"]) == list(series)
    assert list(result["cluster_no"][::2]) == list(result["cluster_no"][1::2])
    assert set(result["cluster_no"]) == set(range(5))
    np.testing.assert_allclose(result["distance"], 0, atol=1e-9)


def test_fewer_profiles_than_clusters(spark):
    points_df = make_points(
        spark, {"summer": 3 + SEASON, "copy": 3 + SEASON, "winter": 3 - SEASON}
    )
    result = _to_pandas(patterns.cluster_seasonal_profiles(points_df))
    assert (len(result), result["cluster_no"].nunique()) == (3, 2)


def test_common_factors_match_leading_singular_vectors(spark):
    log_values = np.random.default_rng(5).normal(size=(30, 48)).cumsum(axis=1)
    series = {str(i): np.exp(row) for i, row in enumerate(log_values)} | {
        "flat": np.ones(48)
    }
    points_df = make_points(spark, series)
    result = _to_pandas(
        patterns.common_factors(points_df, month(0), month(47)), "factor_no", "date"
    )

    _, singular_values, singular_vectors = np.linalg.svd(
        _center_and_normalize(log_values[:, 12:] - log_values[:, :-12])
    )
    expected_scores = [
        vector * np.sign(vector[np.abs(vector).argmax()])
        for vector in singular_vectors[:3]
    ]
    np.testing.assert_allclose(
        result["score"], np.concatenate(expected_scores), atol=1e-9
    )
    np.testing.assert_allclose(
        result["explained"], np.repeat(singular_values[:3] ** 2 / 30, 36)
    )
    assert set(result["n_series"]) == {30} and result["date"][0] == date(2021, 1, 1)
    assert patterns.common_factors(
        points_df.where("series IN ('1', '2', '3')"), month(0), month(47)
    ).isEmpty()
