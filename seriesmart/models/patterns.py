"""Cross-series patterns: seasonal profile clusters and common business cycle factors."""

from collections.abc import Iterator
from datetime import date
from functools import partial

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.functions.dates import to_month_no, month_start, lag_months
from seriesmart.functions.values import median_of_sorted
from seriesmart.models.arrays import to_unit_length, normalized_growth_vectors
from seriesmart.operators.views import series_window, collect_complete_histories
from seriesmart.session import run_concurrently
from seriesmart.sources.files import materialize


def seasonal_profiles(points: DataFrame, min_years: int = 3) -> DataFrame:
    """Return each series' median month-over-month log change per calendar month, as a 12-element unit `vector`."""
    log_change = F.log(F.col("data") / lag_months("data", 1, series_window()))
    return (
        points.where("data > 0")
        .withColumn("change", log_change)
        .groupBy("series", F.month("date").alias("month"))
        .agg(F.sort_array(F.collect_list("change")).alias("changes"))
        .where(f"size(changes) >= {min_years}")
        .withColumn("median", median_of_sorted("changes"))
        .groupBy("series")
        .agg(F.expr("sort_array(collect_list(struct(month, median))).median AS vector"))
        .where("size(vector) = 12")
        .transform(to_unit_length)
    )


def cluster_seasonal_profiles(
    points: DataFrame, n_clusters: int = 5, n_init: int = 3
) -> DataFrame:
    """Cluster seasonal profiles with k-means, returning each series' `cluster_no` and `distance` to its centroid.

    K-means can converge to a poor local optimum, so the lowest-cost model from `n_init` seeds is used.
    """
    profiles = materialize(seasonal_profiles(points))
    if profiles.isEmpty():
        return profiles.selectExpr("series", "0 AS cluster_no", "0D AS distance")
    features = profiles.withColumn("features", array_to_vector("vector"))
    # The default block solver fails when there are fewer distinct profiles than clusters.
    params = {
        "k": n_clusters,
        "maxIter": 100,
        "tol": 1e-3,
        "solver": "row",
        "predictionCol": "cluster_no",
    }
    fit_tasks = (
        partial(KMeans(seed=seed, **params).fit, features) for seed in range(n_init)
    )
    best_model = min(
        run_concurrently(points.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    clustered = best_model.transform(features)
    centroids = clustered.groupBy("cluster_no").agg(
        F.array(*(F.expr(f"avg(vector[{month}])") for month in range(12))).alias("mean")
    )
    squared_distance = " + ".join(
        f"pow(vector[{month}] - mean[{month}], 2)" for month in range(12)
    )
    with_centroids = clustered.join(F.broadcast(centroids), "cluster_no")
    return with_centroids.selectExpr(
        "series", "cluster_no", f"sqrt({squared_distance}) AS distance"
    )


def common_factors(
    points: DataFrame, start: date, end: date, n_factors: int = 3
) -> DataFrame:
    """Compute the principal components of year-over-year growth for series with no gaps from `start` to `end`.

    Each task sums the outer products of its series, so only a months-by-months matrix is shuffled and
    decomposed. Each factor's sign is chosen so that its largest-magnitude entry is positive.
    """
    n_months = to_month_no(end) - to_month_no(start) + 1 - 12

    def sum_outer_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((n_months, n_months))
        n_series = 0
        for batch in batches:
            vectors = np.stack(batch["vector"])
            total += vectors.T @ vectors
            n_series += len(vectors)
        yield pd.DataFrame(
            {
                "entry": np.arange(total.size),
                "total": total.ravel(),
                "n_series": n_series,
            }
        )

    @F.pandas_udf("array<struct<explained: double, scores: array<double>>>")
    def compute_components(matrices: pd.Series) -> pd.Series:
        return matrices.map(
            lambda entries: _leading_components(
                entries.reshape(n_months, -1), n_factors
            )
        )

    matrix = (
        normalized_growth_vectors(
            collect_complete_histories(points.where("data > 0"), start, end), 12
        )
        .select("vector")
        .mapInPandas(sum_outer_products, "entry int, total double, n_series bigint")
        .groupBy("entry")
        .agg(
            F.expr("try_divide(sum(total), sum(n_series)) AS mean"),
            F.sum("n_series").alias("n_series"),
        )
        .where(f"n_series > {n_factors}")
        .groupBy("n_series")
        .agg(F.expr("sort_array(collect_list(struct(entry, mean))).mean AS entries"))
    )
    factors = matrix.select(
        "n_series", F.posexplode(compute_components("entries")).alias("place", "factor")
    )
    return factors.selectExpr("*", "posexplode(factor.scores) AS (i, score)").select(
        F.expr("place + 1 AS factor_no"),
        month_start(f"{to_month_no(start) + 12} + i").alias("date"),
        "score",
        "factor.explained",
        "n_series",
    )


def _leading_components(matrix: np.ndarray, n_components: int) -> list[dict]:
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    leading = zip(
        eigenvalues[::-1][:n_components],
        eigenvectors.T[::-1][:n_components],
        strict=True,
    )
    return [
        {
            "explained": value,
            "scores": vector * np.sign(vector[np.abs(vector).argmax()]),
        }
        for value, vector in leading
    ]
