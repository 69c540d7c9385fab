"""Series-level checks for coverage, outliers and duplicates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.functions.evaluation import evaluate_once
from seriesmart.functions.values import MAD_TO_SIGMA, median_of_sorted
from seriesmart.operators.joins import salted_join
from seriesmart.operators.views import series_window, collect_histories
from seriesmart.sources.files import materialize


def series_coverage(
    points: DataFrame, series: DataFrame, ended_after_months: int = 6
) -> DataFrame:
    """Return the point count, date range, frequency and `status` of each stored series code.

    Frequency is inferred from the shortest interval between points, and any longer interval counts as a gap.
    """
    unbounded_window = series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    intervals = points.withColumn(
        "step", F.col("month_no") - F.lag("month_no").over(series_window())
    )
    series_stats = materialize(
        intervals.withColumn("shortest", F.min("step").over(unbounded_window))
        .groupBy(F.col("series").alias("series_code"))
        .agg(
            F.count("*").alias("n_points"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.min("step").alias("step_months"),
            F.max("step").alias("longest_step_months"),
            F.expr("count_if(step > shortest) AS n_gaps"),
        )
    )
    active_cutoff = series_stats.agg(
        F.add_months(F.max("last_date"), -ended_after_months)
    ).scalar()
    status_expr = (
        F.when(F.isnull("last_date"), "unpublished")
        .when(F.col("last_date") < active_cutoff, "ended")
        .otherwise("active")
    )
    codes = series.filter("series_code IS NOT NULL").select("series_code").distinct()
    coverage = codes.join(series_stats, "series_code", "left").fillna(
        0, ["n_points", "n_gaps"]
    )
    return coverage.withColumn("status", status_expr)


def flag_outliers(
    points: DataFrame, months: int = 6, min_points: int = 5, threshold: float = 6.0
) -> DataFrame:
    """Return points whose absolute robust z-score exceeds `threshold`, using a window of `months` on either side."""

    def z_score_expr(mad_expr: str) -> str:
        return f"try_divide(data - local_median, {MAD_TO_SIGMA}D * {mad_expr})"

    # Under half of the values lie between these indices, so the distance to the nearer endpoint is a lower bound
    # on the median absolute deviation (MAD). This filters out most points before their deviations are sorted.
    low_idx = "int(size(nearby) / 4)"
    high_idx = "int(size(nearby) / 4) + int((size(nearby) + 1) / 2)"
    mad_lower_bound = f"least(local_median - get(nearby, {low_idx}), get(nearby, {high_idx}) - local_median)"
    return (
        points.withColumn(
            "nearby",
            F.collect_list("data").over(series_window().rangeBetween(-months, months)),
        )
        .filter(f"size(nearby) >= {min_points}")
        .withColumn("nearby", evaluate_once("sort_array(nearby)"))
        .withColumn("local_median", median_of_sorted("nearby"))
        .filter(
            f"coalesce(abs({z_score_expr(mad_lower_bound)}) > {threshold}, data <> local_median)"
        )
        .withColumn(
            "distances",
            evaluate_once("sort_array(transform(nearby, x -> abs(x - local_median)))"),
        )
        .withColumn("deviation", median_of_sorted("distances"))
        .selectExpr(
            "series",
            "date",
            "data",
            "local_median",
            f"{z_score_expr('deviation')} AS score",
        )
        .filter(f"abs(score) > {threshold}")
    )


def find_duplicate_series(points: DataFrame, min_points: int = 12) -> DataFrame:
    """Return series with identical histories, with the smallest code in each duplicate group as `leader`.

    Histories are grouped by SHA-256 digest to avoid pairwise comparisons.
    """
    normalized_points = points.withColumn("data", F.expr("if(data = 0, 0D, data)"))
    digests = materialize(
        collect_histories(normalized_points)
        .filter(f"size(data) >= {min_points}")
        .selectExpr(
            "series",
            "bigint(size(data)) AS n_points",
            "sha2(string(month_no) || string(data), 256) AS digest",
        )
    )
    groups = digests.groupBy("digest").agg(
        F.min("series").alias("leader"), F.count("*").alias("group_size")
    )
    duplicates = salted_join(
        digests,
        groups.filter("group_size > 1"),
        ["digest"],
        spread_by="series",
        how="inner",
    )
    return duplicates.select("series", "leader", "group_size", "n_points")
