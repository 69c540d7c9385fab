"""Revision analysis: summary statistics, the largest revisions and their effect on growth rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.functions.dates import month_no
from seriesmart.functions.values import is_finite
from seriesmart.operators.keys import lookup_key, build_series_lookup
from seriesmart.operators.numbering import exact_median
from seriesmart.operators.observations import vintages
from seriesmart.operators.views import IS_MONTH_START
from seriesmart.revisions.history import vintage_window
from seriesmart.schemas import SERIES_DATE_KEY
from seriesmart.sources.files import materialize


def get_estimates(observations: DataFrame) -> DataFrame:
    """Return the vintages that have a finite value."""
    return vintages(observations).filter(is_finite("data"))


def with_previous_estimate(observations: DataFrame) -> DataFrame:
    """Return each estimate with the previous one as `old_data`, dropping rows where that is zero or missing."""
    return (
        get_estimates(observations)
        .withColumn("old_data", F.lag("data").over(vintage_window()))
        .filter("old_data <> 0")
    )


def revision_triangle(observations: DataFrame) -> DataFrame:
    """Return each key's first, second, third and latest estimates, and the run since which it has been unchanged."""
    numbered = get_estimates(observations).withColumns(
        {
            "place": F.row_number().over(vintage_window()),
            "before": F.lag("data").over(vintage_window()),
        }
    )
    return numbered.groupBy(*SERIES_DATE_KEY).agg(
        F.count("*").alias("n_estimates"),
        F.min("run_id").alias("first_run"),
        F.min_by("data", "run_id").alias("first_estimate"),
        F.expr("max(if(place = 2, data, NULL)) AS second_estimate"),
        F.expr("max(if(place = 3, data, NULL)) AS third_estimate"),
        F.max_by("data", "run_id").alias("latest_estimate"),
        F.expr("max_by(data, run_id) - min_by(data, run_id) AS total_revision"),
        F.expr("max(if(data IS DISTINCT FROM before, run_id, NULL)) AS settled_run"),
    )


def revision_statistics(observations: DataFrame, series: DataFrame) -> DataFrame:
    """Count upward and downward revisions per measure and run, and summarise their percentage changes."""
    measures = build_series_lookup(series).select("series", "prefix", "measure_code")
    # Most estimates are unchanged, so pre-aggregating by percentage change gives a much smaller table.
    counts = materialize(
        lookup_key(with_previous_estimate(observations.drop("prefix")), measures)
        .selectExpr(
            "struct(prefix, measure_code, run_id) AS release",
            "100 * (data - old_data) / abs(old_data) AS pct",
        )
        .groupBy("release", "pct")
        .agg(F.count("*").alias("n"))
    )
    totals = counts.groupBy("release").agg(
        F.sum("n").alias("n_compared"),
        F.expr("sum(if(pct > 0, n, 0)) AS n_up"),
        F.expr("sum(if(pct < 0, n, 0)) AS n_down"),
        F.expr("try_divide(sum(pct * n), sum(if(pct <> 0, n, 0))) AS mean_pct"),
        F.expr("max(nullif(abs(pct), 0)) AS max_abs_pct"),
    )
    medians = exact_median(
        counts.filter("pct <> 0").withColumn("pct", F.abs("pct")),
        ["release"],
        "pct",
        "n",
    )
    return totals.join(medians, "release", "left").selectExpr(
        "release.*",
        "n_compared",
        "n_up",
        "n_down",
        "mean_pct",
        "median AS median_abs_pct",
        "max_abs_pct",
    )


def largest_revisions(observations: DataFrame, top: int = 20) -> DataFrame:
    """Return the `top` revisions by relative change for each dataset and run.

    Spark applies the rank limit in each task before the shuffle, so no task has to collect an entire group.
    """
    revised = with_previous_estimate(observations).filter("data <> old_data")
    revised = revised.withColumn(
        "relative_change", F.expr("abs(data - old_data) / abs(old_data)")
    )
    rank_window = Window.partitionBy("prefix", "run_id").orderBy(
        F.desc("relative_change"), *SERIES_DATE_KEY
    )
    ranked = revised.withColumn("rank_no", F.row_number().over(rank_window)).filter(
        f"rank_no <= {top}"
    )
    return ranked.selectExpr(
        "prefix",
        "run_id",
        "rank_no",
        *SERIES_DATE_KEY,
        "old_data",
        "data AS new_data",
        "relative_change",
    )


def realtime_growth(observations: DataFrame) -> DataFrame:
    """Return month-over-month growth in the first and latest runs. Each rate uses values from a single run."""
    lag_window = Window.partitionBy("series").orderBy("run_id", "month_no")
    monthly = get_estimates(observations.filter(IS_MONTH_START)).filter("data > 0")
    return (
        monthly.withColumn("month_no", month_no("date"))
        .withColumn(
            "before", F.lag(F.struct("run_id", "month_no", "data")).over(lag_window)
        )
        .filter("before.run_id = run_id AND before.month_no = month_no - 1")
        .withColumn("growth", F.expr("100 * (data - before.data) / before.data"))
        .groupBy(*SERIES_DATE_KEY)
        .agg(
            F.min("run_id").alias("first_run"),
            F.min_by("growth", "run_id").alias("first_growth"),
            F.max("run_id").alias("latest_run"),
            F.max_by("growth", "run_id").alias("latest_growth"),
        )
        .withColumn(
            "sign_flipped", F.expr("sign(first_growth) * sign(latest_growth) < 0")
        )
    )
