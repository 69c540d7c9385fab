"""Aggregate cells by state and by place."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.functions.dates import lag_months
from seriesmart.operators.joins import CROWDED_ROWS, is_small_lookup
from seriesmart.operators.keys import build_area_lookup
from seriesmart.operators.views import (
    CROSS_AREA_KEY,
    SERIES_CODE_COLUMNS,
    cell_window,
    filter_monthly_cells,
)

AREA = ["prefix", "area_code"]
PLACE_DATE = ["area_fips_id", "date"]


def with_area(cells: DataFrame, areas: DataFrame, *columns: str) -> DataFrame:
    """Add any missing `columns` from each cell's first matching area row, or nulls if there is no match.

    Also accepts series. That table is far smaller, and cells that inherit the columns from it avoid a shuffle by area.
    """
    missing = [column for column in columns if column not in cells.columns]
    if not missing:
        return cells
    lookup = build_area_lookup(areas).select(*AREA, *missing)
    return cells.join(
        (
            F.broadcast(lookup)
            if is_small_lookup(lookup, areas.count())
            else lookup.hint("merge")
        ),
        AREA,
        "left",
    )


def state_rollup(
    counts: DataFrame, areas: DataFrame, whole_territory: int
) -> DataFrame:
    """Roll up local counts by state and area type, with state subtotals and a grand total.

    Areas whose type is `whole_territory` or null are excluded to avoid double counting.
    """
    local = with_area(counts, areas, "state", "area_type_code").filter(
        f"area_type_code <> {whole_territory}"
    )
    group_key = [*CROSS_AREA_KEY, "date"]
    grouping_sets = [
        [*group_key, "state", "area_type_code"],
        [*group_key, "state"],
        group_key,
    ]
    level_name = "CASE grouping_id() WHEN 0 THEN 'state_type' WHEN 1 THEN 'state' ELSE 'total' END"
    totals = local.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.expr(level_name).alias("level_name"),
        F.sum("data").alias("total_data"),
        F.count("*").alias("n_areas"),
    )
    return totals.select(
        *group_key, "level_name", "state", "area_type_code", "total_data", "n_areas"
    )


def chained_state_index(cells: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute a chain-linked monthly index per state from areas that report in both the current and prior month.

    Using a matched sample keeps areas that start, stop or skip reporting from distorting the index.
    """
    group_key = [*CROSS_AREA_KEY, "state"]
    prior_value = lag_months("data", 1, cell_window())
    matched = (
        filter_monthly_cells(cells)
        .filter("data > 0")
        .withColumn("before", prior_value)
        .filter("before IS NOT NULL")
    )
    link_ratios = (
        with_area(matched, areas, "state")
        .filter("state IS NOT NULL")
        .groupBy(*group_key, "date")
        .agg(F.count("*").alias("n_matched"), F.expr("sum(data) / sum(before) AS link"))
    )
    cumulative_window = (
        Window.partitionBy(*group_key)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return link_ratios.withColumn(
        "chain_index", 100 * F.product("link").over(cumulative_window)
    )


def place_panel(
    cells: DataFrame, areas: DataFrame, columns: Mapping[str, tuple[str, str, str]]
) -> DataFrame:
    """Pivot cells to one row per place and date, with a column for each (prefix, sector, measure) in `columns`.

    Area codes differ between datasets, so rows are matched on `area_fips_id`. If several areas in one
    dataset share that id, the value comes from the lowest area code.
    """
    conditions = {
        name: (F.col("prefix") == prefix)
        & (F.col("sector_code") == sector)
        & (F.col("measure_code") == measure)
        for name, (prefix, sector, measure) in columns.items()
    }
    cells_with_fips = with_area(
        cells.filter(reduce(or_, conditions.values())), areas, "area_fips_id"
    )
    agg_exprs = [
        F.min_by("data", F.when(cond, F.col("area_code"))).alias(name)
        for name, cond in conditions.items()
    ]
    return (
        cells_with_fips.filter("area_fips_id IS NOT NULL")
        .groupBy(*PLACE_DATE)
        .agg(*agg_exprs)
    )


def get_panel_partition_key(areas: DataFrame, n_columns: int) -> list[str]:
    """Return the partition key to pass as `together` so that `place_panel` needs no extra shuffle.

    If a place has enough areas to cause skew, partition by series so it is partially aggregated before the shuffle.
    """
    area_counts = (
        areas.filter("area_fips_id IS NOT NULL").groupBy("area_fips_id").count()
    )
    return (
        PLACE_DATE
        if area_counts.filter(F.col("count") * n_columns > CROWDED_ROWS).isEmpty()
        else SERIES_CODE_COLUMNS
    )
