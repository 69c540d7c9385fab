"""Migrate tables from a SQL warehouse, widening their types and preserving their IDs."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from seriesmart.functions.values import finite_or_null
from seriesmart.operators.facts import UNKNOWN_PREFIX
from seriesmart.operators.joins import fits_broadcast, salted_join, with_runtime_stats
from seriesmart.plans.maintenance import take_over_facts
from seriesmart.plans.refresh import ROUNDED_WATERMARK_KEY
from seriesmart.schemas import ARCHIVE, DIM_SERIES, DIMENSIONS, FACT, Table
from seriesmart.session import run_concurrently
from seriesmart.sources.files import materialize
from seriesmart.sources.warehouse import Warehouse

# Defaults for migrated rows in the columns that exist only in this library's tables.
COLUMN_DEFAULTS = {
    FACT: {"prefix": "string(NULL)", "year": "int(NULL)"},
    ARCHIVE: {"change_type": "'revised'", "run_id": "0L"},
}
# Source types accepted for each target type, in addition to strings.
CASTABLE_TYPES = {
    "string": (),
    "int": (IntegralType, DecimalType),
    "bigint": (IntegralType, DecimalType),
    "double": (NumericType,),
    "date": (DateType, TimestampType, TimestampNTZType),
    "timestamp": (DateType, TimestampType, TimestampNTZType),
}


def migrate_sql_warehouse(
    warehouse: Warehouse, source_tables: Mapping[str, DataFrame]
) -> None:
    """Populate an empty warehouse from another warehouse's five dimensions, `fact` and optional `archive`.

    All IDs are preserved. A missing fact prefix is filled from its series, or else by the first load that restates
    the fact. Duplicate facts and those missing a series or date go to `removed_facts`. If the source values are single
    precision, later loads don't treat rounding differences as revisions. Timezone-naive timestamps are read as UTC.

    Raises `ValueError` before writing anything if the warehouse is not empty or any column fails validation.
    """
    tables = [*DIMENSIONS, FACT, *([ARCHIVE] if ARCHIVE.name in source_tables else [])]
    if non_empty := [
        table.name
        for table in (*DIMENSIONS, FACT, ARCHIVE)
        if warehouse.has_rows(table)
    ]:
        raise ValueError(f"the warehouse already has rows in {', '.join(non_empty)}")
    results = run_concurrently(
        warehouse.spark,
        *(
            partial(_find_schema_errors, table, source_tables.get(table.name))
            for table in tables
        ),
    )
    if errors := [error for table_errors in results for error in table_errors]:
        raise ValueError("; ".join(errors))

    converted = {
        table: _cast_to_schema(table, source_tables[table.name]) for table in tables
    }
    with warehouse.update() as update:
        facts = _fill_missing_prefixes(
            converted.pop(FACT), converted[DIM_SERIES]
        ).withColumn("data", finite_or_null("data"))
        writes = [partial(update.replace, table, df) for table, df in converted.items()]
        last_id, *_ = run_concurrently(
            warehouse.spark, partial(take_over_facts, update, facts), *writes
        )
        if dict(source_tables[FACT.name].dtypes)["data"] == "float":
            update.mark(ROUNDED_WATERMARK_KEY, last_id)


def _fill_missing_prefixes(facts: DataFrame, series: DataFrame) -> DataFrame:
    """Fill null fact prefixes from the series dimension.

    The lookup table has one row per block of 64 IDs, with a bitmask per prefix, so it stays broadcastable at a much
    larger scale than the dimension. If it is still too large, the result is materialized, as it is read several times.
    """
    block = F.expr("shiftright(series_id, 6) AS block")
    bit = "shiftleft(1L, int(series_id & 63))"
    masks = (
        series.filter("prefix IS NOT NULL")
        .groupBy(block, "prefix")
        .agg(F.expr(f"bit_or({bit}) AS bits"))
    )
    lookup = with_runtime_stats(
        masks.groupBy("block").agg(
            F.expr("sort_array(collect_list(struct(prefix, bits))) AS masks")
        )
    )
    series_prefix = F.expr(
        f"get(filter(masks, mask -> (mask.bits & {bit}) <> 0), 0).prefix"
    )
    joined = salted_join(
        facts.select("*", block), lookup, ["block"], spread_by="fact_id"
    )
    filled = joined.withColumn(
        "prefix", F.coalesce("prefix", series_prefix, F.lit(UNKNOWN_PREFIX))
    ).select(*facts.columns)
    return filled if fits_broadcast(lookup) else materialize(filled)


def _find_schema_errors(table: Table, rows: DataFrame | None) -> list[str]:
    if rows is None:
        return [f"{table.name} is missing"]
    source_types = {field.name: field.dataType for field in rows.schema}
    errors, cast_checks = [], []
    for name, target_type in table.types.items():
        if name not in source_types:
            errors += (
                []
                if name in COLUMN_DEFAULTS.get(table, ())
                else [f"{table.name}.{name} is missing"]
            )
        elif not isinstance(
            source_types[name], (StringType, NullType, *CASTABLE_TYPES[target_type])
        ):
            errors.append(
                f"{table.name}.{name} is {source_types[name].simpleString()}, not {target_type}"
            )
        elif target_type != "string" and (
            isinstance(source_types[name], (StringType, DecimalType))
            or target_type == "int"
        ):
            cast_checks.append(
                f"count({name}) > count(try_cast({name} AS {target_type})) AS {name}"
            )
    cast_failed = rows.selectExpr(*cast_checks).first().asDict() if cast_checks else {}
    return errors + [
        f"{table.name}.{name} has values that are no {table.types[name]}"
        for name in cast_failed
        if cast_failed[name]
    ]


def _cast_to_schema(table: Table, rows: DataFrame) -> DataFrame:
    source_types = dict(rows.dtypes)

    def build_cast_expr(name: str, target_type: str) -> str:
        if name not in source_types:
            return COLUMN_DEFAULTS[table][name]
        if target_type == "date" and source_types[name] == "timestamp":
            # Periods start at midnight: in the session time zone for JDBC reads, and in UTC for dumps.
            utc_date = f"date_from_unix_date(int(floor(unix_seconds({name}) / 86400)))"
            return f"if({name} = date_trunc('day', {name}), date({name}), {utc_date})"
        if target_type == "timestamp" and source_types[name] != "timestamp":
            return f"timestamp(string(CAST({name} AS timestamp_ntz)) || 'Z')"
        return f"CAST({name} AS {target_type})"

    return rows.selectExpr(
        *(
            f"{build_cast_expr(name, target_type)} AS {name}"
            for name, target_type in table.types.items()
        )
    )
