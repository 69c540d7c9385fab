"""Period-over-period changes, quarterly and annual aggregates, and gap filling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.functions.dates import lag_months
from seriesmart.operators.views import series_window
from seriesmart.schemas import SERIES_DATE_KEY


def period_changes(points: DataFrame, base_year: int) -> DataFrame:
    """Compute each point's monthly and yearly change, trailing 12-month mean and index rebased to `base_year`.

    Lags are measured in calendar months, not rows, so an older point is never substituted for a missing month.
    """
    trailing_12m_window = series_window().rangeBetween(-11, 0)
    full_window = series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    base_year_value = F.expr(f"if(year(date) = {base_year}, data, NULL)")
    with_window_stats = points.withColumns(
        {
            "before_1m": lag_months("data", 1, series_window()),
            "before_12m": lag_months("data", 12, series_window()),
            "n_12m": F.count("*").over(trailing_12m_window),
            "sum_12m": F.sum("data").over(trailing_12m_window),
            "base_mean": F.avg(base_year_value).over(full_window),
            "base_least": F.min(base_year_value).over(full_window),
        }
    )
    change_exprs = [
        expression
        for lag in ("1m", "12m")
        for expression in (
            f"data - before_{lag} AS change_{lag}",
            f"if(before_{lag} > 0, 100 * (data - before_{lag}) / before_{lag}, NULL) AS pct_{lag}",
        )
    ]
    return with_window_stats.selectExpr(
        *SERIES_DATE_KEY,
        "data",
        *change_exprs,
        "if(n_12m = 12, sum_12m / 12, NULL) AS mean_12m",
        f"if(base_least > 0, 100 * data / base_mean, NULL) AS index_{base_year}",
    )


def period_averages(points: DataFrame) -> DataFrame:
    """Compute each series' count, mean, min, max and last value per calendar quarter and year."""
    # Repartitioning before the explode shuffles half as many rows, and the aggregation needs no further shuffle.
    by_year = points.selectExpr(
        "series", "year(date) AS year", "date", "data"
    ).repartition("series", "year")
    with_period = by_year.selectExpr(
        "*", "explode(array('Q' || quarter(date), 'Y')) AS period"
    )
    return with_period.groupBy("series", "year", "period").agg(
        F.count("*").alias("n_points"),
        F.avg("data").alias("mean_data"),
        F.min("data").alias("min_data"),
        F.max("data").alias("max_data"),
        F.max_by("data", "date").alias("last_data"),
    )


def fill_gaps(points: DataFrame) -> DataFrame:
    """Fill missing months between each series' first and last point by linear interpolation."""
    with_next = points.withColumns(
        {
            "step": F.coalesce(
                F.lead("month_no").over(series_window()) - F.col("month_no"), F.lit(1)
            ),
            "following": F.lead("data").over(series_window()),
        }
    )
    return with_next.selectExpr(
        "*", "explode(sequence(0, step - 1)) AS ahead"
    ).selectExpr(
        "series",
        "add_months(date, ahead) AS date",
        "if(ahead = 0, data, data + (following - data) * ahead / step) AS data",
        "ahead > 0 AS is_filled",
        "if(ahead = 0, 0, step - 1) AS gap_months",
    )
