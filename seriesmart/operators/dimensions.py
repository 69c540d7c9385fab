"""Insert-only dimension loads: new members get the next surrogate keys, and existing rows are never updated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.functions.dates import date_parts
from seriesmart.operators.numbering import (
    NumberedRows,
    SortColumns,
    assign_surrogate_keys,
)


def filter_new_by_key(incoming: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return incoming rows whose key is non-null and not in `stored`. Null keys in `stored` are ignored."""
    return incoming.filter(f"{key} IS NOT NULL").join(
        stored.select(key).distinct(), key, "left_anti"
    )


def filter_new_by_composite_key(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return incoming rows whose composite key is not in `stored`, using null-safe equality."""
    stored_keys = stored.selectExpr(
        *(f"{column} AS stored_{column}" for column in key)
    ).distinct()
    join_condition = " AND ".join(f"{column} <=> stored_{column}" for column in key)
    return incoming.join(stored_keys, F.expr(join_condition), "left_anti")


def load_dimension(
    incoming: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    id_column: str,
    last_id: int,
) -> NumberedRows:
    """Return the dimension rows to append: one per new key, with ids assigned in key order, nulls last.

    Incoming rows are deduplicated by key, keeping the row with the fewest nulls and breaking ties by the
    smallest attribute values.
    """
    attributes = [column for column in incoming.columns if column not in key]
    if attributes:
        n_nulls = F.expr(" + ".join(f"int({column} IS NULL)" for column in attributes))
        most_complete = incoming.groupBy(*key).agg(
            F.min(F.struct(n_nulls, *attributes)).alias("fullest")
        )
        members = most_complete.select(
            *key, *(f"fullest.{column}" for column in attributes)
        )
    else:
        members = incoming.distinct()
    sort_columns: SortColumns = [F.asc_nulls_last(column) for column in key]
    return assign_surrogate_keys(
        filter_new_by_composite_key(members, stored, key),
        id_column,
        sort_columns,
        last_id,
    )


def distinct_dates(staged: DataFrame) -> DataFrame:
    """Return the distinct non-null staged dates as `date_full`."""
    return staged.filter("date IS NOT NULL").selectExpr("date AS date_full").distinct()


def load_date_dimension(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the new staged dates for the date dimension, with the next ids in date order. Gaps are not filled.

    There are only about 365 distinct dates per year, so it is safe to number them in a single sorted array.
    """
    new_dates = filter_new_by_key(distinct_dates(staged), stored, "date_full")
    sorted_dates = new_dates.select(
        F.posexplode(F.sort_array(F.collect_list("date_full"))).alias(
            "place", "date_full"
        )
    )
    last_id = stored.selectExpr("coalesce(max(date_id), 0)").scalar()
    numbered = sorted_dates.select(
        (last_id + F.expr("place + 1")).alias("date_id"), "date_full"
    )
    return numbered.withColumns(date_parts("date_full"))
