"""Points and cells: the two cleaned views of the fact table used by downstream analyses.

Both deduplicate heavily repeated facts before their first shuffle. Each series then has at most one row per
date, so windows and arrays over a single series stay bounded at any table size.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seriesmart.functions.dates import month_no
from seriesmart.functions.values import is_finite
from seriesmart.operators.joins import (
    CROWDED_ROWS,
    repartition_by_row_count,
    is_small_lookup,
    with_runtime_stats,
)
from seriesmart.operators.observations import deduplicate_by_key
from seriesmart.schemas import SERIES_DATE_KEY

IS_MONTH_START = "dayofmonth(date) = 1"

SERIES_CODE_COLUMNS = [
    "prefix",
    "seasonal_code",
    "area_code",
    "sector_code",
    "measure_code",
]
CROSS_AREA_KEY = ["prefix", "seasonal_code", "sector_code", "measure_code"]


def get_monthly_facts(facts: DataFrame) -> DataFrame:
    """Return the last inserted fact for each series and month-start date, with its `month_no`."""
    monthly = facts.filter(
        f"series IS NOT NULL AND date IS NOT NULL AND {IS_MONTH_START}"
    )
    latest = deduplicate_by_key(
        monthly.select(*SERIES_DATE_KEY, "fact_id", "data"),
        SERIES_DATE_KEY,
        ["fact_id"],
    )
    return latest.withColumn("month_no", month_no("date"))


def points(facts: DataFrame) -> DataFrame:
    """Return the finite values from `get_monthly_facts` as (series, date, month_no, data)."""
    return (
        get_monthly_facts(facts)
        .filter(is_finite("data"))
        .select(*SERIES_DATE_KEY, "month_no", "data")
    )


def series_window(partition_columns: Iterable[str] = ("series",)) -> WindowSpec:
    """Return a per-series window ordered by `month_no`, so range frames are measured in months."""
    return Window.partitionBy(*partition_columns).orderBy("month_no")


def cell_window() -> WindowSpec:
    """Return a `series_window` for cells. Area comes first because a high-cardinality leading key sorts fastest."""
    return series_window(["area_code", *CROSS_AREA_KEY])


def collect_histories(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per series, with `month_no`, `data` and any `extra_columns` as chronological arrays."""
    columns = ["month_no", "data", *extra_columns]
    # Points are partitioned by (series, date), so partial aggregation before the shuffle would save nothing.
    by_series = df.select("series", *columns).repartition("series").groupBy("series")
    histories = by_series.agg(
        F.sort_array(F.collect_list(F.struct(*columns))).alias("history")
    )
    return histories.select("series", *(f"history.{name}" for name in columns))


def collect_complete_histories(df: DataFrame, start: date, end: date) -> DataFrame:
    """Collect histories from `start` to `end` inclusive, keeping only series with a point in every month."""
    n_months = (end.year - start.year) * 12 + end.month - start.month + 1
    return collect_histories(df.filter(F.col("date").between(start, end))).filter(
        f"size(data) = {n_months}"
    )


def has_measure(measures: Mapping[str, Iterable[str]]) -> Column:
    """Return a predicate matching rows whose `measure_code` is listed for their `prefix` in `measures`."""
    conditions = (
        (F.col("prefix") == prefix) & F.col("measure_code").isin(*codes)
        for prefix, codes in measures.items()
    )
    return reduce(or_, conditions)


def cells(
    facts: DataFrame,
    series: DataFrame,
    series_filter: Column | None = None,
    partition_columns: Sequence[str] = SERIES_CODE_COLUMNS,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Join facts to `series` and return the last inserted fact per (`SERIES_CODE_COLUMNS`, date), if finite.

    Pass predicates on the code columns as `series_filter` instead of filtering the result, so the broadcast decision
    uses the filtered series. If they are too large to broadcast, their ID range still prunes the facts, because IDs
    are ordered by dataset and measure.

    The output has fixed-size partitions keyed by `partition_columns`. Windows and aggregations whose keys include
    these columns reuse that partitioning, so their memory use doesn't grow with the table.

    The `carried` columns of `series` are passed through. They must be functionally dependent on the code columns,
    e.g. an area's state.
    """
    lookup = series.select("series_id", *SERIES_CODE_COLUMNS, *carried)
    lookup = lookup.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in SERIES_CODE_COLUMNS)
    )
    valid_facts = facts.filter("series_id IS NOT NULL AND date IS NOT NULL").select(
        "fact_id", "series_id", "date", "data"
    )
    if series_filter is not None or carried:
        lookup = with_runtime_stats(
            lookup if series_filter is None else lookup.filter(series_filter)
        )
    n_series = lookup.count()
    can_broadcast = is_small_lookup(lookup, n_series)
    if series_filter is not None and not can_broadcast:
        valid_facts = valid_facts.filter(
            F.col("series_id").between(
                *lookup.agg(F.min("series_id"), F.max("series_id")).first()
            )
        )
    n_rows, max_series_rows = (
        valid_facts.groupBy("series_id")
        .count()
        .selectExpr("nvl(sum(count), 0)", "nvl(max(count), 0)")
        .first()
    )
    if max_series_rows > CROWDED_ROWS:
        valid_facts = deduplicate_by_key(
            valid_facts, ["series_id", "date"], ["fact_id"]
        )
    if not can_broadcast:
        valid_facts = repartition_by_row_count(
            valid_facts, n_rows + n_series, ["series_id"]
        )
        lookup = lookup.hint("merge")
    joined = valid_facts.join(lookup, "series_id").drop("series_id")
    latest = deduplicate_by_key(
        repartition_by_row_count(joined, n_rows, partition_columns),
        [*SERIES_CODE_COLUMNS, "date", *carried],
        ["fact_id"],
    )
    return latest.filter(is_finite("data")).drop("fact_id")


def filter_monthly_cells(df: DataFrame) -> DataFrame:
    """Keep cells dated the first of the month and add `month_no`."""
    return df.filter(IS_MONTH_START).withColumn("month_no", month_no("date"))
