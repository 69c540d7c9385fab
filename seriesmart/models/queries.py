"""Queries that run the models on a snapshot. Predictive queries also return the held-out actual values."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.models import (
    adjustment,
    forecast,
    neighbours,
    patterns,
    revisions,
    trend,
    withheld,
)
from seriesmart.operators.views import get_monthly_facts, points
from seriesmart.sources.snapshot import read_table, read_stored_points

LAST_MONTH = date(2023, 9, 1)


def smooth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smoothed long-run trend of each series."""
    return trend.smooth_trend(read_stored_points(spark, data_dir))


def model_based_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonally adjust each series and report its moving seasonality, calendar effects, outliers and level shifts."""
    return adjustment.model_based_adjustment(read_stored_points(spark, data_dir))


def adjust_long_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonally adjust decades of monthly revenue, fitting each series over its full history."""
    return adjustment.model_based_adjustment(
        points(read_table(spark, data_dir, "long_histories"))
    )


def forecast_series(
    spark: SparkSession, data_dir: str, start: date = date(2022, 10, 1)
) -> DataFrame:
    """Return 12 months of forecasts for every monthly series, with 80% prediction intervals and actual values."""
    return forecast.forecast_series(read_stored_points(spark, data_dir), start)


def predict_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' latest estimate in the second-to-last release, with its predicted and actual next value."""
    observations, series = (
        read_table(spark, data_dir, name) for name in ("observations", "stored_series")
    )
    return revisions.backtest_revisions(observations, series)


def estimate_withheld_values(
    spark: SparkSession, data_dir: str, holdout_every: int = 20
) -> DataFrame:
    """Impute withheld values, holding out one in `holdout_every` published values for validation."""
    facts, series = (
        read_table(spark, data_dir, name) for name in ("stored_facts", "stored_series")
    )
    is_holdout = F.pmod("fact_id", F.lit(holdout_every)) == 0
    return withheld.estimate_withheld_values(
        get_monthly_facts(facts), series, is_holdout
    )


def similar_series(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2020, 9, 1),
    end: date = LAST_MONTH,
) -> DataFrame:
    """Return the five nearest neighbours of each series by correlation of monthly log changes."""
    nearest = neighbours.similar_series(read_stored_points(spark, data_dir), start, end)
    return nearest.select("series", "rank_no", "neighbour", "correlation")


def cluster_seasonal_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the series into five clusters by seasonal profile."""
    return patterns.cluster_seasonal_profiles(read_stored_points(spark, data_dir))


def common_factors(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2019, 10, 1),
    end: date = LAST_MONTH,
) -> DataFrame:
    """Return the top three principal components of year-over-year growth across series."""
    return patterns.common_factors(read_stored_points(spark, data_dir), start, end)
