"""Consistency checks for derived measures and sector hierarchy totals."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmart.operators.joins import with_runtime_stats
from seriesmart.operators.views import SERIES_CODE_COLUMNS, has_measure

CROSS_MEASURE_KEY = ["prefix", "seasonal_code", "area_code", "sector_code", "date"]


class MeasureIdentity(NamedTuple):
    """A rule that a dataset's `reported` measure should equal the SQL `formula` over its named `inputs`."""

    name: str
    prefix: str
    reported: str
    inputs: Mapping[str, str]
    formula: str
    allowance: float


def check_measure_identities(
    cells: DataFrame, identities: Sequence[MeasureIdentity]
) -> DataFrame:
    """Return one row per area, sector, date and identity whose absolute error exceeds its tolerance.

    An identity is skipped where a required value is missing or its formula evaluates to null.
    """
    required_measures: dict[str, set[str]] = {}
    for rule in identities:
        required_measures.setdefault(rule.prefix, set()).update(
            [rule.reported, *rule.inputs.values()]
        )
    column_by_code = {
        code: f"measure_{i}"
        for i, code in enumerate(sorted(set().union(*required_measures.values())))
    }
    pivot_exprs = [
        F.max(F.when(F.col("measure_code") == code, F.col("data"))).alias(column)
        for code, column in column_by_code.items()
    ]
    pivoted = (
        cells.filter(has_measure(required_measures))
        .groupBy(*CROSS_MEASURE_KEY)
        .agg(*pivot_exprs)
    )

    def build_check_struct(rule: MeasureIdentity) -> Column:
        formula = rule.formula.format_map(
            {name: column_by_code[code] for name, code in rule.inputs.items()}
        )
        return F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.when(
                F.col("prefix") == rule.prefix, F.col(column_by_code[rule.reported])
            ).alias("reported"),
            F.expr(formula).alias("expected"),
            F.lit(rule.allowance).alias("allowance"),
        )

    comparisons = pivoted.select(
        *CROSS_MEASURE_KEY, F.inline(F.array(*map(build_check_struct, identities)))
    )
    return comparisons.filter("abs(reported - expected) > allowance").drop("allowance")


def get_sector_parents(sectors: DataFrame) -> DataFrame:
    """Return each sector's `parent_code` by longest proper prefix match, ignoring trailing zeros in the codes."""
    codes = sectors.filter("prefix IS NOT NULL AND sector_code IS NOT NULL").select(
        "prefix", "sector_code"
    )
    stems = codes.distinct().withColumn(
        "stem", F.expr("trim(TRAILING '0' FROM sector_code)")
    )
    parent_lookup = stems.groupBy("prefix", "stem").agg(
        F.min("sector_code").alias("parent_code")
    )
    stem_prefixes = (
        stems.filter("stem <> ''")
        .selectExpr("*", "explode(sequence(0, length(stem) - 1)) AS width")
        .withColumn("stem", F.expr("left(stem, width)"))
    )
    ancestors = stem_prefixes.join(parent_lookup, ["prefix", "stem"])
    return ancestors.groupBy("prefix", "sector_code").agg(
        F.max_by("parent_code", "width").alias("parent_code")
    )


def check_sector_totals(
    counts: DataFrame, sectors: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Reconcile each parent sector's count with the sum of its direct subsectors."""
    # Emit each value twice: once for its own sector and once as a child of its parent.
    stack_expr = (
        "stack(2, sector_code, data, double(NULL), parent_code, double(NULL), data)"
    )
    non_sector_columns = [
        column for column in SERIES_CODE_COLUMNS if column != "sector_code"
    ]
    status_expr = f"""
        CASE WHEN child_sum - data > {tolerance}D THEN 'over'
             WHEN data - child_sum > {tolerance}D THEN 'under'
             ELSE 'ok' END
    """
    return (
        counts.join(
            with_runtime_stats(get_sector_parents(sectors)),
            ["prefix", "sector_code"],
            "left",
        )
        .selectExpr(
            *non_sector_columns, "date", f"{stack_expr} AS (sector_code, own, child)"
        )
        .filter("sector_code IS NOT NULL")
        .groupBy(*SERIES_CODE_COLUMNS, "date")
        .agg(
            F.max("own").alias("data"),
            F.count("child").alias("n_children"),
            F.sum("child").alias("child_sum"),
        )
        .filter("data IS NOT NULL AND n_children > 0")
        .withColumn("status", F.expr(status_expr))
    )
