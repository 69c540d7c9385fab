"""Filtering, type casting and deduplication for (series, date, data) rows."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmart.functions.dates import ISO_DATE_FORMAT, parse_date
from seriesmart.functions.values import nan_to_null, parse_number
from seriesmart.runs import YearRange
from seriesmart.schemas import SERIES_DATE_KEY

HAS_KEY = "series IS NOT NULL AND date IS NOT NULL"
LACKS_KEY = "(series IS NULL OR date IS NULL)"

# Rows of one release may arrive after the next release, so the run takes precedence over arrival order.
RELEASE_ORDER = ("run_id", "obs_id")


def select_dataset(df: DataFrame, prefixes: str | Sequence[str]) -> DataFrame:
    """Filter to one or more datasets by prefix."""
    return df.filter(
        F.col("prefix").isin(
            [prefixes] if isinstance(prefixes, str) else list(prefixes)
        )
    )


def filter_year_range(df: DataFrame, years: YearRange) -> DataFrame:
    """Filter to the year range. The bounds are date literals, so the predicate is pushed down to the Parquet scan."""
    return df.filter(
        F.col("date").between(date(years.start, 1, 1), date(years.end, 12, 31))
    )


def stamp_audit_time(df: DataFrame, column: str, run_time: datetime) -> DataFrame:
    """Set an audit column to the run's timestamp, which is the same for every row and every retry."""
    return df.withColumn(column, F.lit(run_time))


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union the batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def conform_types(
    df: DataFrame,
    date_column: str = "date",
    value_column: str = "data",
    date_format: str = ISO_DATE_FORMAT,
) -> DataFrame:
    """Cast the raw columns to a `date` and a double `data`. NaN and unparseable strings become null."""
    dtypes = dict(df.dtypes)
    parsed_date = (
        parse_date(date_column, date_format)
        if dtypes[date_column] == "string"
        else F.to_date(date_column)
    )
    value = (
        parse_number(value_column)
        if dtypes[value_column] == "string"
        else nan_to_null(f"double({value_column})")
    )
    return df.withColumns({"date": parsed_date, "data": value})


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Keep the last row per key in `order_by` order, computing any `extra_aggs` over all of the key's rows.

    Uses an aggregation instead of a window, so duplicates of a hot key are combined before the shuffle. With
    several order columns the row is shuffled as one struct, so drop unneeded columns first.
    """
    value_columns = [name for name in df.columns if name not in (*key, *order_by)]
    if len(order_by) > 1:
        latest = df.groupBy(*key).agg(
            F.max(F.struct(*order_by, *value_columns)).alias("winner"), *extra_aggs
        )
        return latest.select("*", "winner.*").drop("winner")
    (order_column,) = order_by
    value_aggs = [
        F.expr(f"max_by({name}, {order_column}) AS {name}") for name in value_columns
    ]
    return df.groupBy(*key).agg(
        F.max(order_column).alias(order_column), *value_aggs, *extra_aggs
    )


def last_write_wins(
    df: DataFrame,
    order_by: Sequence[str] = RELEASE_ORDER,
    *extra_aggs: Column,
    key: Sequence[str] = SERIES_DATE_KEY,
) -> DataFrame:
    """Return the latest row per (series, date), even if its value is null. NaN becomes null."""
    latest = deduplicate_by_key(df.filter(HAS_KEY), key, order_by, *extra_aggs)
    return latest.withColumn("data", nan_to_null("data"))


def newest_values(
    staged: DataFrame,
    order_by: Sequence[str] = RELEASE_ORDER,
    key: Sequence[str] = SERIES_DATE_KEY,
) -> DataFrame:
    """Apply `last_write_wins` to only the columns that a load needs."""
    return last_write_wins(
        staged.select("prefix", *key, "data", *order_by), order_by, key=key
    )


def vintages(
    observations: DataFrame, key: Sequence[str] = SERIES_DATE_KEY
) -> DataFrame:
    """Return each run's last observation per (series, date). NaN becomes null.

    Each key keeps one row per run, so windows over its vintages stay small however often it was polled.
    """
    latest = deduplicate_by_key(
        observations.filter(HAS_KEY), [*key, "run_id"], ["obs_id"]
    )
    return latest.withColumn("data", nan_to_null("data"))
