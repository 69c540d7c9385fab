"""Per-run fetch metrics: exact reports and approximate counts from bounded-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.operators.observations import HAS_KEY

RUN_DATASET_KEY = ["run_id", "prefix"]

# 2 ** 14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
SKETCH_BITS = 14


def fetch_run_report(responses: DataFrame) -> DataFrame:
    """Count requests, failures, batches that never succeeded, and requested and returned series per run and dataset.

    Each parsed response is exploded into its batch ID, requested codes and returned codes, so a single
    parse and aggregation yield the distinct counts for all three.
    """
    item_map_expr = """
        map('batch', array(string(batch_id)),
            'requested', series,
            'answered', filter(entries, entry -> size(entry.points) > 0).code)
    """
    base_columns = [*RUN_DATASET_KEY, "fetched_at"]
    item_stats = (
        responses.selectExpr(
            *base_columns,
            "entries IS NULL AS failed",
            f"explode({item_map_expr}) AS (kind, items)",
        )
        .selectExpr(*base_columns, "failed", "kind", "explode(items) AS item")
        .filter("item IS NOT NULL")
        .groupBy(*RUN_DATASET_KEY, "kind", "item")
        .agg(
            F.count("*").alias("n"),
            F.count_if("failed").alias("n_failed"),
            F.min("fetched_at").alias("first_fetch"),
            F.max("fetched_at").alias("last_fetch"),
        )
    )
    return item_stats.groupBy(*RUN_DATASET_KEY).agg(
        F.expr("sum(if(kind = 'batch', n, 0)) AS n_requests"),
        F.expr("sum(if(kind = 'batch', n_failed, 0)) AS n_failed"),
        F.expr("count_if(kind = 'batch') AS n_batches"),
        F.expr("count_if(kind = 'batch' AND n_failed = n) AS n_lost_batches"),
        F.expr("count_if(kind = 'requested') AS n_requested"),
        F.expr("count_if(kind = 'answered') AS n_answered"),
        F.min("first_fetch").alias("first_fetch"),
        F.max("last_fetch").alias("last_fetch"),
    )


def load_sketches(observations: DataFrame) -> DataFrame:
    """Compute the exact row count and HyperLogLog sketches of series and keys per dataset and run."""
    return (
        observations.filter(HAS_KEY)
        .groupBy("prefix", "run_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("series"), SKETCH_BITS).alias("series_sketch"),
            F.hll_sketch_agg(F.xxhash64("series", "date"), SKETCH_BITS).alias(
                "key_sketch"
            ),
        )
    )


def approx_load_counts(sketches: DataFrame) -> DataFrame:
    """Roll up row counts and estimated distinct series and keys per dataset and run, per dataset and overall."""
    return sketches.rollup("prefix", "run_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("series_sketch")).alias("n_series"),
        F.hll_sketch_estimate(F.hll_union_agg("key_sketch")).alias("n_keys"),
    )


def approx_hot_series(
    observations: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find series with at least `min_share` of a run's rows, using one frequent-items sketch per run.

    Series below `min_share - max_error` are never returned. Count errors are under `max_error` of the run's rows.
    """
    # A sketch tracking m items has an error of at most 3.5 / m of the rows; reserve half of max_error as margin.
    max_items_tracked = math.ceil(7 / max_error)
    top_k = math.ceil(1 / (min_share - max_error))
    by_run = observations.filter("series IS NOT NULL").groupBy("run_id")
    top_series = by_run.agg(
        F.count("*").alias("run_rows"),
        F.expr(f"approx_top_k(series, {top_k}, {max_items_tracked}) AS top"),
    )
    estimates = top_series.selectExpr(
        "run_id", "inline(top) AS (series, n_rows)", "run_rows"
    )
    return estimates.filter(
        F.col("n_rows") >= F.col("run_rows") * (min_share - max_error / 2)
    )
