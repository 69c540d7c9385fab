"""Per-run checks for missing series and conflicting duplicates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.functions.values import nan_to_null
from seriesmart.operators.joins import salted_join, with_runtime_stats
from seriesmart.operators.observations import HAS_KEY
from seriesmart.schemas import SERIES_DATE_KEY
from seriesmart.sources.files import materialize


def find_series_missing_from_runs(observations: DataFrame) -> DataFrame:
    """Return one row per range of consecutive dataset runs in which a previously observed series is missing.

    Loads leave the facts of a missing series unchanged, so they silently go stale. `missing_from` is the
    first run of the gap, and `returned_in` is the first run after it, or null if the series is still missing.
    """
    series_runs = materialize(
        observations.filter("series IS NOT NULL")
        .select("prefix", "series", "run_id")
        .distinct()
    )
    dataset_window = Window.partitionBy("prefix").orderBy("run_id")
    runs = (
        series_runs.select("prefix", "run_id")
        .distinct()
        .withColumn("missing_from", F.lead("run_id").over(dataset_window))
        .withColumn(
            "n_later",
            F.count("*").over(dataset_window.rowsBetween(1, Window.unboundedFollowing)),
        )
    )
    series_window = Window.partitionBy("series", "prefix").orderBy("run_id")
    return (
        salted_join(
            series_runs,
            with_runtime_stats(runs),
            ["prefix", "run_id"],
            spread_by="series",
            how="inner",
        )
        .withColumn("returned_in", F.lead("run_id").over(series_window))
        .withColumn(
            "n_runs_missed",
            F.col("n_later") - F.lead("n_later", default=-1).over(series_window) - 1,
        )
        .filter("n_runs_missed > 0")
        .select("prefix", "series", "missing_from", "returned_in", "n_runs_missed")
    )


def find_conflicting_duplicates(observations: DataFrame) -> DataFrame:
    """Return keys staged with conflicting values (including nulls) within a run, and the value a load keeps.

    Loads silently keep the last value, so this shows where the source changed during extraction.
    """
    return (
        observations.filter(HAS_KEY)
        .withColumn("data", nan_to_null("data"))
        .groupBy("run_id", *SERIES_DATE_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.expr("count_if(data IS NULL) AS n_withheld"),
            F.min("data").alias("min_data"),
            F.max("data").alias("max_data"),
            F.max_by("data", "obs_id").alias("kept_data"),
        )
        .filter("min_data <> max_data OR n_withheld BETWEEN 1 AND n_rows - 1")
    )
