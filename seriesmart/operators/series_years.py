"""Filter and partition rows by series and year.

The rows of a series-year differ in few bytes, so they compress well in shuffles and files as long as they are
co-located. Partitioning by date too would scatter them, and the calendar already bounds a year's distinct keys.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmart.operators.joins import (
    CROWDED_ROWS,
    repartition_by_row_count,
    bloom_prefilter,
    with_may_match,
)
from seriesmart.operators.observations import HAS_KEY, RELEASE_ORDER, newest_values
from seriesmart.sources.files import materialize

SERIES_YEAR_COLUMNS = ["series", "year"]
YEARLY_JOIN_KEY = [*SERIES_YEAR_COLUMNS, "date"]

# Pruning superseded rows is worth its cost above this average row count per series-year (two per month).
RESTATED_ROWS = 24


def with_year(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("date"))


def prune_superseded_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null series or date, and nearly all rows superseded by a later run.

    Only each month's latest `run_id` is shuffled. Rows with a null `run_id`, or not dated the first of a
    month, are never treated as superseded.
    """
    keyed = with_year(df.filter(HAS_KEY))
    is_monthly = F.expr("run_id IS NOT NULL AND dayofmonth(date) = 1")
    latest_run_ids = F.array(
        *(
            F.max(F.when(F.month("date") == month, F.col("run_id")))
            for month in range(1, 13)
        )
    )
    runs_by_year = (
        keyed.filter(is_monthly)
        .groupBy(*SERIES_YEAR_COLUMNS)
        .agg(latest_run_ids.alias("runs"))
    )
    latest = materialize(
        runs_by_year.selectExpr(
            *SERIES_YEAR_COLUMNS,
            "explode(array_distinct(array_compact(runs))) AS run_id",
        )
    )
    return (
        with_may_match(keyed, latest, latest.columns)
        .filter(F.col("may_match") | ~is_monthly)
        .select(*df.columns)
    )


class SeriesYears(NamedTuple):
    """Materialized row counts per (`series`, `year`), with a `span` predicate that is pushed down to the scan."""

    counts: DataFrame
    n_rows: int
    is_crowded: bool
    is_restated: bool
    years: list[int]
    span: Column

    @classmethod
    def of(cls, df: DataFrame) -> "SeriesYears":
        counts = materialize(
            with_year(df.filter(HAS_KEY)).groupBy(*SERIES_YEAR_COLUMNS).count()
        )
        n_rows, max_count, n_series_years, years, min_series, max_series = (
            counts.selectExpr(
                "nvl(sum(count), 0)",
                "nvl(max(count), 0)",
                "count(*)",
                "collect_set(year)",
                "min(series)",
                "max(series)",
            ).first()
        )
        span = F.col("series").between(min_series, max_series) & F.col("year").isin(
            years
        )
        return cls(
            counts,
            n_rows,
            max_count > CROWDED_ROWS,
            n_rows > RESTATED_ROWS * n_series_years,
            years,
            span,
        )

    def pick(self, df: DataFrame) -> DataFrame:
        """Filter `df` to these series-years without shuffling it. A few Bloom filter false positives may remain."""
        return bloom_prefilter(df.filter(self.span), self.counts, SERIES_YEAR_COLUMNS)

    def collapse(
        self, df: DataFrame, deduplicate: Callable[..., DataFrame]
    ) -> DataFrame:
        """Apply `deduplicate(df, key=YEARLY_JOIN_KEY)` in fixed-size partitions that hold whole series-years.

        `df` should be the rows that were counted. Skewed series-years are also deduplicated beforehand, so
        that hot keys are reduced before the shuffle.
        """
        df = with_year(df.filter(HAS_KEY))
        if self.is_crowded:
            hot_keys = F.broadcast(self.counts.filter(F.col("count") > CROWDED_ROWS))
            deduplicated = deduplicate(
                df.join(hot_keys, SERIES_YEAR_COLUMNS, "left_semi"), key=YEARLY_JOIN_KEY
            )
            df = deduplicated.union(
                df.join(hot_keys, SERIES_YEAR_COLUMNS, "left_anti").select(
                    *deduplicated.columns
                )
            )
        return deduplicate(
            repartition_by_row_count(df, self.n_rows, SERIES_YEAR_COLUMNS),
            key=YEARLY_JOIN_KEY,
        )

    def newest(
        self, df: DataFrame, order_by: Sequence[str] = RELEASE_ORDER
    ) -> DataFrame:
        """Return the latest value per key. Where runs overlap, most superseded rows are pruned before the shuffle."""
        if self.is_restated and order_by[0] == "run_id":
            df = prune_superseded_rows(df)
        return self.collapse(df, partial(newest_values, order_by=order_by))


def join_by_year(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Inner or outer join on `YEARLY_JOIN_KEY`, shuffling by series and year only."""
    aliases = {name: f"other_{name}" for name in YEARLY_JOIN_KEY}
    # Use datediff because an equality condition would add the date to the shuffle key.
    condition = F.expr(
        "series = other_series AND year = other_year AND datediff(date, other_date) = 0"
    )
    joined = left.join(right.withColumnsRenamed(aliases).hint("merge"), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {name: F.coalesce(name, alias) for name, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())
