"""Build the catalogue of all possible series from each dataset's code lists, and split it into request batches."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmart.functions.codes import compose_series_code, default_sector
from seriesmart.operators.numbering import rank_within
from seriesmart.operators.observations import union_batches
from seriesmart.runs import YearRange

# Maximum number of series the source accepts per request.
BATCH_SIZE = 50
SERIES_PER_TASK = 1_000_000

SMALL_LISTS = ("seasonal", "measure", "sector")
REQUIRED_LISTS = ("area", "seasonal", "measure")
AREA_DETAILS = ["area_type_code", "state", "state_id", "area_fips_id"]
CODE_COLUMNS = ["prefix", "list_name", "code", "label", *AREA_DETAILS]

# Sort order for ids and requests. It differs from the order of the components within a series code.
SERIES_ORDER = ["prefix", "seasonal_code", "measure_code", "sector_code", "area_code"]


@dataclass(frozen=True)
class CodeLists:
    """The dataset `registry` and the records of all code lists (`codes`, with columns `CODE_COLUMNS`)."""

    registry: DataFrame
    codes: DataFrame

    @classmethod
    def from_tables(
        cls, registry: DataFrame, small_lists: DataFrame, areas: DataFrame
    ) -> "CodeLists":
        small_codes = small_lists.filter(F.col("list_name").isin(*SMALL_LISTS))
        areas = areas.withColumnsRenamed({"area_code": "code", "area_text": "label"})
        codes = union_batches(
            small_codes.withColumnRenamed("code_text", "label"),
            areas.withColumn("list_name", F.lit("area")),
        )
        return cls(registry, codes.select(*CODE_COLUMNS))

    def prefixes(self) -> DataFrame:
        return self.registry.filter("prefix IS NOT NULL").select("prefix").distinct()

    def usable(self) -> "CodeLists":
        """Keep the non-null codes of registered datasets, adding an empty sector code for datasets without sectors."""
        non_null_codes = self.codes.filter("code IS NOT NULL")
        without_sectors = self.prefixes().join(
            non_null_codes.filter("list_name = 'sector'"), "prefix", "left_anti"
        )
        codes = union_batches(
            non_null_codes.join(self.registry, "prefix", "left_semi"),
            without_sectors.selectExpr("prefix", "'sector' AS list_name", "'' AS code"),
        )
        return CodeLists(self.registry, codes)


def normalize_code_lists(codes: DataFrame) -> DataFrame:
    """Replace the empty sector with the default sector, to match how the dimensions store it."""
    is_sector = F.col("list_name") == "sector"
    defaults = default_sector("code", "label")
    return codes.withColumns(
        {
            name: F.when(is_sector, value).otherwise(F.col(name))
            for name, value in defaults.items()
        }
    )


def enumerate_series(code_lists: CodeLists) -> DataFrame:
    """Return every combination of a dataset's seasonal, measure, sector and area codes, with its `series_code`.

    Expects the output of `CodeLists.usable`. The area list is large and may be skewed towards one dataset, so the
    join key is salted. Each salt bucket joins to one row holding the dataset's three small lists, which are
    exploded only after the join.
    """

    def collect_codes(name: str) -> Column:
        member = F.struct(
            F.col("code").alias(f"{name}_code"), F.col("label").alias(f"{name}_text")
        )
        return F.collect_list(F.when(F.col("list_name") == name, member)).alias(name)

    n_partitions = _cross_join_partition_count(code_lists)
    n_salts = 4 * n_partitions
    members = code_lists.codes.groupBy("prefix", "list_name", "code").agg(
        F.min("label").alias("label")
    )
    areas = members.filter("list_name = 'area'").selectExpr(
        "prefix", "code AS area_code", f"pmod(hash(code), {n_salts}) AS share"
    )
    small_lists = (
        members.filter(F.col("list_name").isin(*SMALL_LISTS))
        .groupBy("prefix")
        .agg(*map(collect_codes, SMALL_LISTS))
        .withColumn("share", F.expr(f"explode(sequence(0, {n_salts - 1}))"))
    )
    # The cross product is far larger than its inputs, so set the partition count rather than rely on input size.
    key = ["prefix", "share"]
    combinations = (
        areas.repartition(n_partitions, *key)
        .join(small_lists.repartition(n_partitions, *key), key)
        .drop("share")
    )
    for name in SMALL_LISTS:
        combinations = combinations.select("*", F.inline(name)).drop(name)
    return combinations.withColumn("series_code", compose_series_code())


def _cross_join_partition_count(code_lists: CodeLists) -> int:
    """Return a partition count sized for all datasets' cross products, and at least the default parallelism."""
    product = " * ".join(
        f"double(count_if(list_name = '{name}'))" for name in ("area", *SMALL_LISTS)
    )
    n_series = sum(
        size
        for _, size in code_lists.codes.groupBy("prefix").agg(F.expr(product)).collect()
    )
    return max(
        int(n_series // SERIES_PER_TASK),
        code_lists.codes.sparkSession.sparkContext.defaultParallelism,
    )


def deduplicate_series(combinations: DataFrame) -> DataFrame:
    """Keep the first combination per series code, since variable-width components can concatenate to the same code."""
    label_columns = [
        name
        for name in combinations.columns
        if name not in (*SERIES_ORDER, "series_code")
    ]
    first = F.min(F.struct(*SERIES_ORDER, *label_columns)).alias("first")
    return (
        combinations.groupBy("series_code").agg(first).select("series_code", "first.*")
    )


def listed_series(code_lists: CodeLists) -> DataFrame:
    """Return one row per possible series code, with its components."""
    return deduplicate_series(
        enumerate_series(code_lists).select("series_code", *SERIES_ORDER)
    )


def build_series_dimension(code_lists: CodeLists) -> DataFrame:
    """Return one row per possible series, with all series dimension columns except the id.

    If a prefix or code has several labels, the lexicographically smallest is used.
    """
    titles = code_lists.registry.groupBy("prefix").agg(
        F.min("prefix_long").alias("prefix_long"),
        F.min("prefix_desc").alias("prefix_desc"),
    )
    series = deduplicate_series(enumerate_series(code_lists)).withColumnRenamed(
        "seasonal_text", "seasonal_desc"
    )
    return series.join(titles, "prefix")


def order_series(series: DataFrame) -> DataFrame:
    """Add each series' 1-based `ordinal` within its dataset."""
    return rank_within(series, SERIES_ORDER[:1], SERIES_ORDER[1:], "ordinal")


def batch_requests(
    ordered_series: DataFrame,
    group_columns: Sequence[str] = ("prefix",),
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Split each group's codes into consecutive batches by `ordinal`. Every code is in exactly one batch."""
    if batch_size < 1:
        raise ValueError("a batch must hold at least one series")
    batches = ordered_series.groupBy(
        *group_columns, F.expr(f"(ordinal - 1) div {batch_size} AS batch_id")
    )
    return batches.agg(
        F.expr(
            "sort_array(collect_list(struct(ordinal, series_code))).series_code AS series"
        )
    )


def plan_requests(
    series: DataFrame, *year_ranges: YearRange, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return one request per batch of `series` and year range."""
    year_structs = ", ".join(
        f"named_struct('start_year', {r.start}, 'end_year', {r.end})"
        for r in year_ranges
    )
    batches = batch_requests(order_series(series), batch_size=batch_size)
    return batches.selectExpr("*", f"inline(array({year_structs}))")
