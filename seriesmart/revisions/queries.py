"""Revision reports that run against a snapshot."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from seriesmart.operators.labels import join_labels_by_code
from seriesmart.revisions import analysis, history
from seriesmart.sources.snapshot import read_table

DEFAULT_AS_OF_TIME = datetime(2024, 2, 19, 20, tzinfo=UTC)


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def current_and_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current and previous value for each series and period, with dimension labels."""
    facts, series, areas = (
        read_table(spark, data_dir, name)
        for name in ("stored_facts", "stored_series", "stored_areas")
    )
    return join_labels_by_code(
        history.current_and_previous(facts, _read_observations(spark, data_dir)),
        series,
        areas,
    )


def facts_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = DEFAULT_AS_OF_TIME
) -> DataFrame:
    """Return fact values as of the retrieval time `moment`, flagging those that have changed since."""
    facts = read_table(spark, data_dir, "stored_facts")
    return history.facts_as_of(facts, _read_observations(spark, data_dir), moment)


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of the value for each series and period, with its validity interval."""
    return history.revision_history(_read_observations(spark, data_dir))


def revision_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first, second, third and latest estimate for each series and period."""
    return analysis.revision_triangle(_read_observations(spark, data_dir))


def revision_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency, magnitude and direction of revisions by release and measure."""
    series = read_table(spark, data_dir, "stored_series")
    return analysis.revision_statistics(_read_observations(spark, data_dir), series)


def largest_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest relative revisions per dataset and release."""
    return analysis.largest_revisions(_read_observations(spark, data_dir))


def realtime_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month growth as first reported and after revisions, flagging sign changes."""
    return analysis.realtime_growth(_read_observations(spark, data_dir))
