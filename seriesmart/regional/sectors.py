"""Sector composition by area. All functions expect cells from a single dataset, seasonal code and count measure."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.functions.dates import lag_months
from seriesmart.operators.joins import salted_join, with_runtime_stats
from seriesmart.operators.views import series_window, filter_monthly_cells
from seriesmart.sources.files import materialize

SECTOR_DATE_KEY = ["sector_code", "date"]


def location_quotients(cells: DataFrame, total_sector: str) -> DataFrame:
    """Divide each sector's share of its area's total by its share across all areas that report the sector."""
    area_total = F.max(F.when(F.col("sector_code") == total_sector, F.col("data")))
    with_totals = materialize(
        cells.filter("data > 0")
        .withColumn("total", area_total.over(Window.partitionBy("area_code", "date")))
        .filter(F.isnotnull("total") & (F.col("sector_code") != total_sector))
        .select("area_code", *SECTOR_DATE_KEY, "data", "total")
    )
    overall = with_totals.groupBy(*SECTOR_DATE_KEY).agg(
        F.expr("sum(data) / sum(total) AS overall_share")
    )
    return salted_join(
        with_totals,
        with_runtime_stats(overall),
        SECTOR_DATE_KEY,
        spread_by="area_code",
        how="inner",
    ).selectExpr(
        "area_code",
        *SECTOR_DATE_KEY,
        "data / total AS share",
        "overall_share",
        "data / total / overall_share AS quotient",
    )


def with_prior_year_base(cells: DataFrame) -> DataFrame:
    """Add the value from twelve months earlier as `base`, keeping monthly cells where both values are positive."""
    base = lag_months("data", 12, series_window(["area_code", "sector_code"]))
    with_base = (
        filter_monthly_cells(cells)
        .filter("data > 0")
        .withColumn("base", base)
        .filter("base IS NOT NULL")
    )
    return with_base.select("area_code", *SECTOR_DATE_KEY, "data", "base")


def shift_share(cells: DataFrame) -> DataFrame:
    """Decompose each area's year-over-year change into overall growth, sector mix and local effects.

    The sectors in `cells` must not overlap.
    """
    with_base = materialize(with_prior_year_base(cells))
    date_window = Window.partitionBy("date")
    rates = (
        with_base.groupBy(*SECTOR_DATE_KEY)
        .agg(F.expr("sum(data - base) AS change"), F.sum("base").alias("bases"))
        .select(
            *SECTOR_DATE_KEY,
            F.expr("change / bases AS sector_rate"),
            (
                F.sum("change").over(date_window) / F.sum("bases").over(date_window)
            ).alias("overall_rate"),
        )
    )
    with_rates = salted_join(
        with_base,
        with_runtime_stats(rates),
        SECTOR_DATE_KEY,
        spread_by="area_code",
        how="inner",
    )
    return with_rates.groupBy("area_code", "date").agg(
        F.expr("sum(data - base) AS total_change"),
        F.expr("sum(base * overall_rate) AS overall_effect"),
        F.expr("sum(base * (sector_rate - overall_rate)) AS mix_effect"),
        F.expr("sum(data - base - base * sector_rate) AS local_effect"),
    )
