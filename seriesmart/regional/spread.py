"""Distribution of a measure across areas: top-N rankings, percentiles and diffusion indexes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.functions.dates import lag_months
from seriesmart.operators.joins import salted_join, with_runtime_stats
from seriesmart.operators.views import (
    CROSS_AREA_KEY,
    IS_MONTH_START,
    SERIES_CODE_COLUMNS,
    cell_window,
    filter_monthly_cells,
)
from seriesmart.regional.totals import with_area
from seriesmart.sources.files import materialize

GROUP_KEY = [*CROSS_AREA_KEY, "date"]

# Maximum rank error of an approximate percentile, as a fraction of the group size.
RANK_ERROR = 0.001

BUCKETS_PER_RANK = 3


def area_rankings(
    cells: DataFrame, areas: DataFrame, whole_territory: int, top: int = 10
) -> DataFrame:
    """Return the `top` local areas per measure, sector and month, with their prior-year rank among all local areas.

    To avoid sorting entire groups, only top-N candidates are ranked, and the prior-year rank is computed by
    counting the cells that ranked at or above the area.
    """
    enriched = with_area(cells.filter(IS_MONTH_START), areas, "area_type_code")
    local = materialize(
        enriched.filter(f"area_type_code IS DISTINCT FROM {whole_territory}").drop(
            "area_type_code"
        )
    )
    rank_window = Window.partitionBy(*GROUP_KEY).orderBy(F.desc("data"), "area_code")
    ranked = _get_top_n_candidates(local, top).withColumn(
        "rank_no", F.row_number().over(rank_window)
    )
    top_n = materialize(ranked.filter(f"rank_no <= {top}"))

    join_key = [*SERIES_CODE_COLUMNS, "date"]
    prior = local.join(
        top_n.selectExpr(*SERIES_CODE_COLUMNS, "add_months(date, -12) AS date"),
        join_key,
        "left_semi",
    )
    prior_values = prior.groupBy(*GROUP_KEY).agg(
        F.collect_list(F.struct("area_code", "data")).alias("marks")
    )
    ranks_at_or_above = (
        "data > mark.data OR data = mark.data AND area_code <= mark.area_code"
    )
    prior_ranks = (
        salted_join(
            local,
            with_runtime_stats(prior_values),
            GROUP_KEY,
            spread_by="area_code",
            how="inner",
        )
        .withColumn(
            "area_code",
            F.expr(f"explode(filter(marks, mark -> {ranks_at_or_above}).area_code)"),
        )
        .groupBy(*SERIES_CODE_COLUMNS, F.add_months("date", 12).alias("date"))
        .agg(F.count("*").alias("rank_year_before"))
    )
    rankings = with_area(top_n, areas, "area_text").join(prior_ranks, join_key, "left")
    return rankings.select(
        *GROUP_KEY, "rank_no", "area_code", "area_text", "data", "rank_year_before"
    )


def _get_top_n_candidates(cells: DataFrame, top: int) -> DataFrame:
    """Return the cells that could rank in the `top` of their group, without sorting the group.

    Areas are hashed into buckets. The Nth largest bucket maximum is a lower bound for the top N values.
    """
    bucket = F.pmod(F.xxhash64("area_code"), BUCKETS_PER_RANK * max(top, 1))
    maxima = cells.groupBy(*GROUP_KEY, bucket).agg(F.max("data").alias("data"))
    cutoffs = maxima.groupBy(*GROUP_KEY).agg(
        F.expr(f"get(sort_array(collect_list(data), false), {top - 1}) AS bar")
    )
    return (
        salted_join(
            cells, with_runtime_stats(cutoffs), GROUP_KEY, spread_by="area_code"
        )
        .filter("nvl(data >= bar, true)")
        .drop("bar")
    )


def approx_area_percentiles(
    cells: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute approximate percentiles across areas per measure, sector and date, using mergeable sketches."""
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = cells.groupBy("date", *CROSS_AREA_KEY).agg(
        F.count("*").alias("n_areas"),
        F.percentile_approx("data", fractions, int(1 / RANK_ERROR)).alias("cuts"),
    )
    columns = [
        f"cuts[{i}] AS p{percentile}" for i, percentile in enumerate(percentiles)
    ]
    return summaries.selectExpr(*GROUP_KEY, "n_areas", *columns)


def diffusion_index(cells: DataFrame, spans: Sequence[int] = (1, 3, 12)) -> DataFrame:
    """Compute the percentage of areas where a measure rose over each span of months. Unchanged areas count as half."""
    lag_columns = {
        f"before_{span}": lag_months("data", span, cell_window()) for span in spans
    }
    counts = [
        F.expr(f"count_if(data {comparison} before_{span}) AS {direction}_{span}")
        for span in spans
        for direction, comparison in (("up", ">"), ("flat", "="), ("down", "<"))
    ]
    stack_args = ", ".join(
        f"{span}, up_{span}, flat_{span}, down_{span}" for span in spans
    )
    return (
        filter_monthly_cells(cells)
        .withColumns(lag_columns)
        .groupBy(*GROUP_KEY)
        .agg(*counts)
        .selectExpr(
            *GROUP_KEY,
            f"stack({len(spans)}, {stack_args}) AS (span_months, n_up, n_flat, n_down)",
        )
        .filter("n_up + n_flat + n_down > 0")
        .withColumn(
            "diffusion", F.expr("100 * (n_up + n_flat / 2) / (n_up + n_flat + n_down)")
        )
    )
