"""Enrich facts with labels from their dimensions."""

from pyspark.sql import DataFrame

from seriesmart.operators.joins import salted_join
from seriesmart.operators.keys import Dimensions, build_area_lookup, build_series_lookup


def join_labels_by_keys(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return each fact's series, date and value, with labels joined on its five dimension keys."""
    return (
        facts.drop("prefix", "year")
        .join(dimensions.series.select("series_id", "prefix"), "series_id", "left")
        .join(dimensions.area.select("area_id", "area_text"), "area_id", "left")
        .join(dimensions.sector.select("sector_id", "sector_text"), "sector_id", "left")
        .join(
            dimensions.measure.select("measure_id", "measure_text"),
            "measure_id",
            "left",
        )
        .join(
            dimensions.date.select("date_id", "year", "month_name"), "date_id", "left"
        )
        .select(
            "series",
            "date",
            "data",
            "prefix",
            "area_text",
            "sector_text",
            "measure_text",
            "year",
            "month_name",
        )
    )


def join_labels_by_code(
    df: DataFrame, series: DataFrame, areas: DataFrame
) -> DataFrame:
    """Add the dataset prefix and the area, sector and measure labels to a table with one row per (series, date)."""
    area_key = ["prefix", "area_code"]
    area_labels = build_area_lookup(areas).select(*area_key, "area_text")
    labels = salted_join(
        build_series_lookup(series),
        area_labels,
        area_key,
        spread_by="series",
        counted_in=series,
    )
    labels = labels.select(
        "series", "prefix", "area_text", "sector_text", "measure_text"
    )
    return df.join(labels, "series", "left")
