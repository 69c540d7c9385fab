"""Validate code lists and find staged series missing from the lists or the series dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.functions.codes import normalize_code
from seriesmart.operators.catalogue import REQUIRED_LISTS, CodeLists, enumerate_series
from seriesmart.operators.joins import with_runtime_stats
from seriesmart.operators.keys import build_series_lookup
from seriesmart.operators.observations import union_batches

CODE_LIST_KEY = ["prefix", "list_name"]


def check_code_lists(code_lists: CodeLists) -> DataFrame:
    """Return one row per problem in the raw code lists, with the affected row count in `n_rows`.

    List-level problems are `missing_list`, `unregistered` and `null_code`. Code-level problems are
    `repeated_code`, `conflicting_labels` and `odd_width`, which can indicate a dropped leading zero.
    """
    codes = code_lists.codes.groupBy(*CODE_LIST_KEY, "code").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(F.struct("label")).alias("n_labels"),
    )
    non_null_codes = codes.filter("code IS NOT NULL")
    modal_widths = with_runtime_stats(
        non_null_codes.groupBy(*CODE_LIST_KEY, F.length("code").alias("width"))
        .count()
        .groupBy(*CODE_LIST_KEY)
        .agg(F.expr("max_by(width, struct(count, width)) AS usual_width"))
    )
    required = code_lists.prefixes().select(
        "prefix", F.explode(F.lit(list(REQUIRED_LISTS))).alias("list_name")
    )
    list_sizes = codes.groupBy(*CODE_LIST_KEY).agg(F.sum("n_rows").alias("n_rows"))
    findings = {
        "missing_list": required.join(
            modal_widths, CODE_LIST_KEY, "left_anti"
        ).withColumn("n_rows", F.expr("0L")),
        "unregistered": list_sizes.join(code_lists.prefixes(), "prefix", "left_anti"),
        "null_code": codes.filter("code IS NULL"),
        "repeated_code": non_null_codes.filter("n_rows > 1 AND n_labels = 1"),
        "conflicting_labels": non_null_codes.filter("n_labels > 1"),
        "odd_width": non_null_codes.join(modal_widths, CODE_LIST_KEY).filter(
            "length(code) <> usual_width"
        ),
    }
    problem_dfs = (
        df.withColumn("problem", F.lit(problem)) for problem, df in findings.items()
    )
    return union_batches(*problem_dfs).select(
        *CODE_LIST_KEY, "code", "problem", "n_rows"
    )


def find_unknown_series(
    observations: DataFrame, series: DataFrame, code_lists: CodeLists
) -> DataFrame:
    """Return observed series missing from the series dimension, with the likely `cause`.

    A `newly_listed` series is resolved by the dimension job. A `misspelt` series matches a stored code
    after trimming and uppercasing. All others are `unlisted`.
    """
    series_lookup = build_series_lookup(series).select("series", "series_id")
    observed = observations.filter("series IS NOT NULL").groupBy("series")
    observed = observed.agg(
        F.count("*").alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    listed = (
        enumerate_series(code_lists)
        .selectExpr("series_code AS series", "true AS is_listed")
        .distinct()
    )
    cause_expr = """
        CASE WHEN is_listed THEN 'newly_listed'
             WHEN likely_series_id IS NOT NULL THEN 'misspelt'
             ELSE 'unlisted' END AS cause
    """
    return (
        observed.join(series_lookup, "series", "left_anti")
        .join(listed, "series", "left")
        .withColumn("tidied", normalize_code("series"))
        .join(series_lookup.toDF("tidied", "likely_series_id"), "tidied", "left")
        .selectExpr(
            "series",
            "n_rows",
            "first_date",
            "last_date",
            "likely_series_id",
            cause_expr,
        )
    )
