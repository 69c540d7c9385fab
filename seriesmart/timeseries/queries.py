"""Time series queries over a snapshot's stored facts."""

from pyspark.sql import DataFrame, SparkSession

from seriesmart.datasets import HEADLINE_SERIES
from seriesmart.sources.snapshot import read_stored_points
from seriesmart.timeseries import cycles, periods


def period_changes(
    spark: SparkSession, data_dir: str, base_year: int = 2022
) -> DataFrame:
    """Return each value with its monthly and yearly change, trailing 12-month mean and rebased index."""
    return periods.period_changes(read_stored_points(spark, data_dir), base_year)


def period_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each series by quarter and year."""
    return periods.period_averages(read_stored_points(spark, data_dir))


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series at monthly frequency, interpolating missing and suppressed values."""
    return periods.fill_gaps(read_stored_points(spark, data_dir))


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monthly series' trend, seasonal factors and adjusted values by classical decomposition."""
    return cycles.seasonal_decomposition(read_stored_points(spark, data_dir))


def find_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find persistent level shifts, such as those caused by a boundary or definition change."""
    return cycles.find_level_shifts(read_stored_points(spark, data_dir))


def downturn_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' maximum drawdown and recovery date."""
    return cycles.downturn_recovery(read_stored_points(spark, data_dir))


def lead_lag_correlation(
    spark: SparkSession, data_dir: str, headline: str = HEADLINE_SERIES
) -> DataFrame:
    """Correlate each series' year-over-year growth with the headline series' at several leads and lags."""
    return cycles.lead_lag_correlation(read_stored_points(spark, data_dir), headline)
