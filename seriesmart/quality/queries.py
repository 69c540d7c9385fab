"""Entry points for running data quality checks and reports on a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from seriesmart.datasets import HOUSEHOLDS, SECTOR_COUNTS, WORKPLACES
from seriesmart.operators.views import has_measure
from seriesmart.quality import arrivals, code_lists, consistency, fetching, keys, series
from seriesmart.quality.consistency import MeasureIdentity
from seriesmart.schemas import LOAD_SKETCHES
from seriesmart.sources import snapshot
from seriesmart.sources.responses import parse_log
from seriesmart.sources.snapshot import (
    read_table,
    read_stored_cells,
    read_stored_points,
)

# Tolerances allow for rounding: slightly over half a unit in the last published digit.
IDENTITIES = (
    MeasureIdentity(
        "workforce",
        HOUSEHOLDS,
        "01",
        {"working": "02", "seeking": "04"},
        "{working} + {seeking}",
        0.5,
    ),
    MeasureIdentity(
        "seeker_share",
        HOUSEHOLDS,
        "09",
        {"seeking": "04", "workforce": "01"},
        "try_divide(100 * {seeking}, {workforce})",
        0.06,
    ),
    MeasureIdentity(
        "weekly_pay",
        WORKPLACES,
        "12",
        {"hours": "05", "hourly": "09"},
        "{hours} * {hourly}",
        0.006,
    ),
)


def check_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or unregistered lists, and null, duplicate, conflicting or malformed codes."""
    return code_lists.check_code_lists(
        snapshot.read_snapshot_code_lists(spark, data_dir)
    )


def unknown_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed series missing from the series dimension, with the likely cause."""
    return code_lists.find_unknown_series(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "stored_series"),
        snapshot.read_snapshot_code_lists(spark, data_dir).usable(),
    )


def fetch_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, failures, batches that never succeeded and returned series per run and dataset."""
    return fetching.fetch_run_report(
        parse_log(read_table(spark, data_dir, "responses"))
    )


def series_missing_from_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return series that were missing from a run, leaving stale facts, and the run in which they reappeared."""
    return arrivals.find_series_missing_from_runs(
        read_table(spark, data_dir, "observations")
    )


def conflicting_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys staged with conflicting values within a run, and the value a load keeps."""
    return arrivals.find_conflicting_duplicates(
        read_table(spark, data_dir, "observations")
    )


def approx_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sketches per dataset and run, then use them to estimate distinct series and keys at three rollup levels."""
    sketches = fetching.load_sketches(read_table(spark, data_dir, "observations"))
    with snapshot.create_empty_warehouse(spark).update() as update:
        return fetching.approx_load_counts(update.replace(LOAD_SKETCHES, sketches))


def approx_hot_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which series account for at least 0.5% of a run's rows."""
    return fetching.approx_hot_series(read_table(spark, data_dir, "observations"))


def audit_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invalid foreign key in the stored facts."""
    facts = read_table(spark, data_dir, "stored_facts")
    return keys.audit_fact_keys(facts, snapshot.read_stored_dimensions(spark, data_dir))


def relabelled_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return codes with multiple labels, and the number of facts referencing an ID other than the code's first."""
    facts = read_table(spark, data_dir, "stored_facts")
    return keys.find_relabelled_codes(
        facts, snapshot.read_stored_dimensions(spark, data_dir)
    )


def check_measure_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods in which related measures for the same area are inconsistent."""
    cells = read_stored_cells(spark, data_dir, together=consistency.CROSS_MEASURE_KEY)
    return consistency.check_measure_identities(cells, IDENTITIES)


def check_sector_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each sector's count with the sum of its published subsectors."""
    counts = read_stored_cells(
        spark,
        data_dir,
        has_measure(SECTOR_COUNTS),
        together=["area_code", "measure_code", "date"],
    )
    return consistency.check_sector_totals(
        counts, read_table(spark, data_dir, "stored_sectors")
    )


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the publication status, date range, frequency and gaps of each stored series."""
    return series.series_coverage(
        read_stored_points(spark, data_dir),
        read_table(spark, data_dir, "stored_series"),
    )


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outliers relative to each series' rolling median, such as zeroed values and unit errors."""
    return series.flag_outliers(read_stored_points(spark, data_dir))


def duplicate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return series published under multiple codes with identical histories."""
    return series.find_duplicate_series(read_stored_points(spark, data_dir))
