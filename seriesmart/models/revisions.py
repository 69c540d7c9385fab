"""Predict how the next release will revise each series' latest estimate."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.functions.values import quantised_median
from seriesmart.operators.keys import lookup_key, build_series_lookup
from seriesmart.revisions.analysis import get_estimates
from seriesmart.schemas import SERIES_DATE_KEY
from seriesmart.sources.files import materialize

# Grouping columns, from coarsest to finest. `age` is the number of times the value has been published.
FEATURES = ["age", "prefix", "measure_code"]
# Pseudo-count given to the parent group's estimate when shrinking a group's estimate towards it.
PRIOR_WEIGHT = 10


def predict_revisions(
    observations: DataFrame, series: DataFrame, run_id: int | None
) -> DataFrame:
    """Return each series' latest date in run `run_id`, with its `first_estimate` and `predicted` revised value.

    Early estimates have a systematic bias that depends on the measure. The prediction applies the historical
    median revision of latest estimates in the same `FEATURES` group. Groups with fewer examples are shrunk more
    strongly towards their parent group. Runs after `run_id` are excluded.
    """
    estimates = materialize(
        _latest_estimates(observations.filter(F.col("run_id") <= run_id), series)
    )
    medians = materialize(
        estimates.filter("next_estimate IS NOT NULL")
        .rollup(*FEATURES)
        .agg(
            quantised_median("ln(next_estimate) - ln(data)").alias("revision"),
            F.count("*").alias("n_examples"),
            F.expr(f"{len(FEATURES)} - bit_count(grouping_id()) AS depth"),
        )
    )
    global_median = medians.filter("depth = 0").select("revision").scalar()
    scored = estimates.filter(F.col("run_id") == run_id).withColumn(
        "expected", F.coalesce(global_median, F.lit(0.0))
    )
    shrinkage_expr = f"expected + coalesce((revision - expected) * n_examples / (n_examples + {PRIOR_WEIGHT}), 0)"
    for depth in range(1, len(FEATURES) + 1):
        group_key = F.struct(*FEATURES[:depth]).alias("group")
        group_medians = medians.filter(f"depth = {depth}").select(
            group_key, "revision", "n_examples"
        )
        scored = scored.select("*", group_key).join(group_medians, "group", "left")
        scored = scored.withColumn("expected", F.expr(shrinkage_expr)).drop(
            *group_medians.columns
        )
    return scored.selectExpr(
        *SERIES_DATE_KEY, "data AS first_estimate", "data * exp(expected) AS predicted"
    )


def backtest_revisions(observations: DataFrame, series: DataFrame) -> DataFrame:
    """Join predictions from the second-to-last run to the last run's `actual` values; empty with under two runs."""
    runs = observations.select("run_id").distinct().orderBy(F.desc("run_id")).take(2)
    last_run_id, previous_run_id = (
        (runs[0].run_id, runs[1].run_id) if len(runs) == 2 else (None, None)
    )
    actuals = get_estimates(observations.filter(F.col("run_id") == last_run_id)).filter(
        "data > 0"
    )
    return (
        predict_revisions(observations, series, previous_run_id)
        .join(
            actuals.selectExpr(*SERIES_DATE_KEY, "data AS actual"),
            SERIES_DATE_KEY,
            "left",
        )
        .select(*SERIES_DATE_KEY, "first_estimate", "actual", "predicted")
    )


def _latest_estimates(observations: DataFrame, series: DataFrame) -> DataFrame:
    """Return the latest date's estimate per series and run, with its features and the next estimate for that date."""
    revision_window = Window.partitionBy("series").orderBy("date", "run_id")
    date_rank = F.rank().over(Window.partitionBy("series").orderBy("date"))
    has_next_estimate = F.lead("date").over(revision_window) == F.col("date")
    estimates = get_estimates(observations).filter("data > 0")
    estimates = estimates.withColumns(
        {
            "age": F.row_number().over(revision_window) - date_rank + 1,
            "next_estimate": F.when(
                has_next_estimate, F.lead("data").over(revision_window)
            ),
        }
    )
    latest_aggs = (
        F.max_by(name, "date").alias(name)
        for name in ("date", "data", "age", "next_estimate")
    )
    measures = build_series_lookup(series).select("series", "prefix", "measure_code")
    return lookup_key(estimates.groupBy("series", "run_id").agg(*latest_aggs), measures)
