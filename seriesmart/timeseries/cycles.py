"""Seasonality, level shifts, downturns and lead-lag correlation. All are ratio-based and use positive values only."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.functions.dates import lag_months
from seriesmart.functions.values import FLAT_SPAN, median_of_sorted
from seriesmart.operators.views import series_window
from seriesmart.schemas import SERIES_DATE_KEY


def seasonal_decomposition(points: DataFrame) -> DataFrame:
    """Apply classical multiplicative decomposition with a centred 12-month moving average and 12 fixed factors.

    Series without a trend value for each of the 12 calendar months are excluded.
    """
    full_window = series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    month_span = F.lead("month_no", 6).over(series_window()) - F.lag(
        "month_no", 6
    ).over(series_window())
    edge_sum = F.lead("data", 6).over(series_window()) + F.lag("data", 6).over(
        series_window()
    )
    inner_sum = F.sum("data").over(series_window().rowsBetween(-5, 5))
    with_trend = points.filter("data > 0").withColumn(
        "trend", F.when(month_span == 12, (inner_sum + edge_sum / 2) / 12)
    )
    ratios = {
        f"ratio_{month}": F.avg(
            F.expr(f"if(pmod(month_no, 12) = {month}, data / trend, NULL)")
        ).over(full_window)
        for month in range(12)
    }
    factor = f"array({', '.join(ratios)})[pmod(month_no, 12)] / (({' + '.join(ratios)}) / 12)"
    with_factor = with_trend.withColumns(ratios).selectExpr(
        *SERIES_DATE_KEY, "data", "trend", f"{factor} AS factor"
    )
    return with_factor.filter("factor IS NOT NULL").withColumn(
        "adjusted", F.expr("data / factor")
    )


def find_level_shifts(points: DataFrame, min_ratio: float = 1.125) -> DataFrame:
    """Find months starting a 12-month window entirely above or below the previous one by more than `min_ratio`.

    Comparing the min and max of two full years excludes both seasonal effects and single outliers.
    """
    two_year_values = F.collect_list("data").over(series_window().rangeBetween(-12, 11))
    direction = f"""
        CASE WHEN array_min(later) > {min_ratio}D * array_max(earlier) THEN 'up'
             WHEN array_min(earlier) > {min_ratio}D * array_max(later) THEN 'down' END
    """
    return (
        points.filter("data > 0")
        .withColumn("two_years", two_year_values)
        .filter("size(two_years) = 24")
        .selectExpr(
            *SERIES_DATE_KEY,
            "slice(two_years, 1, 12) AS earlier",
            "slice(two_years, 13, 12) AS later",
        )
        .select(
            *SERIES_DATE_KEY,
            F.expr(direction).alias("direction"),
            median_of_sorted("sort_array(earlier)").alias("level_before"),
            median_of_sorted("sort_array(later)").alias("level_after"),
        )
        .filter("direction IS NOT NULL")
        .withColumn(
            "shift_pct", F.expr("100 * (level_after - level_before) / level_before")
        )
    )


def downturn_recovery(points: DataFrame) -> DataFrame:
    """Return each series' maximum drawdown and the first date it recovered to the prior peak."""
    running_window = series_window().rowsBetween(Window.unboundedPreceding, 0)
    full_window = series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_trough = (
        points.filter("data > 0")
        .withColumn("peak", F.max("data").over(running_window))
        .withColumn(
            "trough",
            F.min(F.expr("struct(data / peak, date, data, peak)")).over(full_window),
        )
        .filter("trough.data < trough.peak")
    )
    drawdowns = with_trough.groupBy("series").agg(
        F.expr(
            "max(if(date < trough.date AND data = trough.peak, date, NULL)) AS peak_date"
        ),
        F.expr("max(trough.peak) AS peak_data"),
        F.expr("max(trough.date) AS trough_date"),
        F.expr("max(trough.data) AS trough_data"),
        F.expr("max(100 * (trough.peak - trough.data) / trough.peak) AS fall_pct"),
        F.expr(
            "min(if(date > trough.date AND data >= trough.peak, date, NULL)) AS recovery_date"
        ),
    )
    return drawdowns.withColumn(
        "months_to_recover", F.expr("int(months_between(recovery_date, trough_date))")
    )


def yearly_growth(points: DataFrame) -> DataFrame:
    """Add year-over-year log growth as `growth`, keeping positive points with a positive value 12 months earlier."""
    prior_year_value = lag_months("data", 12, series_window())
    with_growth = points.filter("data > 0").withColumn(
        "growth", F.log(F.col("data") / prior_year_value)
    )
    return with_growth.filter("growth IS NOT NULL")


def lead_lag_correlation(
    points: DataFrame, headline: str, max_lag_months: int = 6, min_pairs: int = 24
) -> DataFrame:
    """Correlate each series' year-over-year growth with the headline's at leads and lags up to `max_lag_months`.

    A series whose correlation peaks at a positive `lead_months` leads the headline series.
    """
    # Safe to broadcast: the row count is bounded by one series' months times the number of offsets.
    shifted_headline = (
        yearly_growth(points.filter(F.col("series") == headline))
        .selectExpr(
            "month_no",
            "growth",
            f"explode(sequence({-max_lag_months}, {max_lag_months})) AS lead_months",
        )
        .selectExpr(
            "month_no - lead_months AS month_no", "lead_months", "growth AS headline"
        )
    )
    correlation = f"""
        if(least(max(growth) - min(growth), max(headline) - min(headline)) < {FLAT_SPAN}, NULL,
           covar_pop(growth, headline) / (stddev_pop(growth) * stddev_pop(headline))) AS correlation
    """
    pairs = yearly_growth(points).join(F.broadcast(shifted_headline), "month_no")
    correlations = pairs.groupBy("series", "lead_months").agg(
        F.count("*").alias("n_pairs"), F.expr(correlation)
    )
    return correlations.filter(f"n_pairs >= {min_pairs}")
