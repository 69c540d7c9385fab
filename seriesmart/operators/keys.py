"""Look up the five dimension keys for staged rows and facts.

A code may have several dimension rows. Lookups use the lowest id, so they never fan out, and they
are left joins, so unmatched rows are kept with a null key.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.operators.joins import fits_broadcast, salted_join, bloom_prefilter
from seriesmart.operators.observations import union_batches
from seriesmart.schemas import DIMENSION_KEYS
from seriesmart.sources.files import materialize

CODE_DIMENSIONS = ("area", "sector", "measure")
CODE_KEYS = [f"{name}_id" for name in CODE_DIMENSIONS]
_HAS_CODE_KEYS = f"({' AND '.join(f'{key} IS NOT NULL' for key in CODE_KEYS)})"


class Dimensions(NamedTuple):
    series: DataFrame
    area: DataFrame
    sector: DataFrame
    measure: DataFrame
    date: DataFrame


def deduplicate_dimension(
    dimension: DataFrame, key: list[str], id_column: str
) -> DataFrame:
    """Return the row with the lowest id for each non-null natural key."""
    attributes = [
        column for column in dimension.columns if column not in (*key, id_column)
    ]
    attribute_aggs = [
        F.expr(f"min_by({column}, {id_column}) AS {column}") for column in attributes
    ]
    valid_rows = dimension.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in key)
    )
    return valid_rows.groupBy(*key).agg(
        F.min(id_column).alias(id_column), *attribute_aggs
    )


def build_series_lookup(series: DataFrame) -> DataFrame:
    """Build a lookup table keyed on `series` from the series dimension."""
    return deduplicate_dimension(
        series, ["series_code"], "series_id"
    ).withColumnRenamed("series_code", "series")


def build_area_lookup(areas: DataFrame) -> DataFrame:
    """Build a lookup table keyed on (`prefix`, `area_code`) from the area dimension."""
    return deduplicate_dimension(areas, ["prefix", "area_code"], "area_id")


def lookup_key_via_series(series: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add the area, sector and measure ids to series rows. Codes are scoped to their prefix."""
    for name in CODE_DIMENSIONS:
        join_key = ["prefix", f"{name}_code"]
        ids = deduplicate_dimension(
            getattr(dimensions, name).select(*join_key, f"{name}_id"),
            join_key,
            f"{name}_id",
        )
        series = salted_join(
            series, ids, join_key, spread_by="series_id", counted_in=dimensions.series
        )
    return series


def lookup_key(
    df: DataFrame, series_lookup: DataFrame, row_id_column: str | None = None
) -> DataFrame:
    """Left join a lookup table on `series`.

    Pass `row_id_column` for raw rows, which may be skewed by series; the join is then salted on that column.
    """
    if row_id_column is None:
        return df.join(series_lookup, "series", "left")
    return salted_join(df, series_lookup, ["series"], spread_by=row_id_column)


def lookup_date_key(
    df: DataFrame, dates: DataFrame, output_column: str = "date_id"
) -> DataFrame:
    """Add each row's date id as `output_column`. The lookup has one row per day, so it is safe to broadcast."""
    date_lookup = dates.groupBy(F.col("date_full").alias("date")).agg(
        F.min("date_id").alias(output_column)
    )
    return df.join(F.broadcast(date_lookup), "date", "left")


def resolve_keys(
    df: DataFrame, dimensions: Dimensions, row_id_column: str | None = None
) -> DataFrame:
    """Add all five dimension keys to rows that have none.

    The dimensions are joined to each other first, so the large table is shuffled at most once.
    """
    series = lookup_key_via_series(build_series_lookup(dimensions.series), dimensions)
    series_lookup = materialize(series.select("series", "series_id", *CODE_KEYS))
    return lookup_date_key(
        lookup_key(df, series_lookup, row_id_column), dimensions.date
    )


def series_keys(dimensions: Dimensions, series: DataFrame) -> DataFrame:
    """Materialize the code and four ids of the given series dimension rows for reuse in `fill_missing_keys`."""
    return materialize(
        lookup_key_via_series(series, dimensions).select(
            "series_code", "series_id", *CODE_KEYS
        )
    )


def prune_series_dimension(series: DataFrame, facts: DataFrame) -> DataFrame:
    """Filter the series dimension to the rows that `fill_missing_keys` may need for these facts."""
    codes = (
        facts.filter("series_id IS NULL").selectExpr("series AS series_code").distinct()
    )
    ids = facts.filter(f"NOT {_HAS_CODE_KEYS}").select("series_id").distinct()
    return (
        series.join(codes, "series_code", "left_semi")
        .unionByName(series.join(ids, "series_id"))
        .distinct()
    )


def fill_missing_keys(
    facts: DataFrame, key_lookup: DataFrame, dates: DataFrame
) -> DataFrame:
    """Backfill null dimension keys in facts with one row per (series, date). Existing keys are never overwritten.

    Each fact is joined with the series at most once. This takes three scans, so materialize `facts` first.
    """
    lookup_columns = [f"{key} AS found_{key}" for key in ("series_id", *CODE_KEYS)]
    missing_series_id = facts.filter("series_id IS NULL")
    with_series_id = facts.filter("series_id IS NOT NULL")
    missing_code_keys = with_series_id.filter(f"NOT {_HAS_CODE_KEYS}")
    lookup_by_code = _prefilter_keys(
        key_lookup, missing_series_id.selectExpr("series AS series_code")
    )
    lookup_by_id = _prefilter_keys(key_lookup, missing_code_keys.select("series_id"))
    joined = union_batches(
        lookup_key(
            missing_series_id,
            build_series_lookup(lookup_by_code).selectExpr("series", *lookup_columns),
        ),
        missing_code_keys.join(
            lookup_by_id.selectExpr("series_id", *lookup_columns), "series_id", "left"
        ),
        with_series_id.filter(_HAS_CODE_KEYS),
    )
    filled_keys = {key: F.coalesce(key, f"found_{key}") for key in DIMENSION_KEYS}
    return (
        lookup_date_key(joined, dates, "found_date_id")
        .withColumns(filled_keys)
        .select(*facts.columns)
    )


def _prefilter_keys(keys: DataFrame, required: DataFrame) -> DataFrame:
    """Bloom-filter `keys` to possible matches in `required`, unless `keys` is small enough to broadcast."""
    return (
        keys
        if fits_broadcast(keys)
        else bloom_prefilter(keys, materialize(required.distinct()), required.columns)
    )
