"""Point-in-time queries and version history for published values."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seriesmart.functions.values import nan_to_null
from seriesmart.operators.observations import HAS_KEY, union_batches, vintages
from seriesmart.schemas import SERIES_DATE_KEY


def vintage_window() -> WindowSpec:
    """Return a window over each key's vintages, oldest first."""
    return Window.partitionBy(*SERIES_DATE_KEY).orderBy("run_id")


def _get_as_of_and_latest(
    facts: DataFrame, observations: DataFrame, as_of_filter: Column
) -> DataFrame:
    """Return each key's as-of version as `past` and its latest version overall as `now`.

    The as-of version is the latest among the stored facts and the observations that match `as_of_filter`.
    """
    # Stored facts have a null run_id, which sorts before every other run.
    combined = union_batches(
        facts.selectExpr(
            *SERIES_DATE_KEY, "data", "fact_id AS row_id", "true AS was_known"
        ),
        observations.withColumns(
            {"row_id": F.col("obs_id"), "was_known": as_of_filter}
        ),
    )
    version = "struct(run_id, row_id, data)"
    by_key = (
        combined.filter(HAS_KEY)
        .withColumn("data", nan_to_null("data"))
        .groupBy(*SERIES_DATE_KEY)
    )
    return by_key.agg(
        F.expr(f"max(if(was_known, {version}, NULL)) AS past"),
        F.expr(f"max({version}) AS now"),
    )


def current_and_previous(facts: DataFrame, observations: DataFrame) -> DataFrame:
    """Return each key's value after the latest run, with the value that run replaced as `previous_data`."""
    latest_run = observations.agg(F.max("run_id")).scalar()
    return _get_as_of_and_latest(
        facts, observations, F.col("run_id") < latest_run
    ).selectExpr(
        *SERIES_DATE_KEY,
        "now.data",
        "if(past.data <> now.data, past.data, NULL) AS previous_data",
    )


def facts_as_of(
    facts: DataFrame, observations: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the values known at the `as_of` timestamp, alongside their latest values.

    `facts` is the initial state, before any observations are applied.
    """
    versions = _get_as_of_and_latest(
        facts, observations, F.col("retrieval_date") <= as_of
    )
    return versions.filter("past IS NOT NULL").selectExpr(
        *SERIES_DATE_KEY,
        "past.data",
        "past.run_id",
        "now.data AS latest_data",
        "past.data IS DISTINCT FROM now.data AS changed_since",
    )


def revision_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per key and range of consecutive runs with the same value.

    Reverting to an earlier value creates a new version.
    """
    unbounded_window = vintage_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = vintages(observations).withColumns(
        {
            "place": F.row_number().over(vintage_window()),
            "before": F.lag("data").over(vintage_window()),
            "n_vintages": F.count("*").over(unbounded_window),
        }
    )
    next_version_start = F.coalesce(
        F.lead("place").over(vintage_window()), F.expr("n_vintages + 1")
    )
    return numbered.filter("place = 1 OR data IS DISTINCT FROM before").select(
        *SERIES_DATE_KEY,
        F.row_number().over(vintage_window()).alias("version_no"),
        "data",
        F.col("run_id").alias("from_run"),
        F.lead("run_id").over(vintage_window()).alias("to_run"),
        F.col("retrieval_date").alias("valid_from"),
        F.lead("retrieval_date").over(vintage_window()).alias("valid_to"),
        (next_version_start - F.col("place")).alias("n_runs"),
    )
