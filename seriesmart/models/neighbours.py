"""Approximate nearest neighbour search for the most correlated series, without an all-pairs comparison.

Each tree of random hyperplanes hashes a series to a path. Series are sorted by path, split into fixed-size buckets
and ranked exactly within each bucket, so task size is bounded regardless of data volume or skew from duplicates.
A single tree misses neighbours across bucket boundaries, so the number of trees is doubled until the results
converge, as measured over all series. Every reported correlation is exact.
"""

import math
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.models.arrays import normalized_growth_vectors
from seriesmart.operators.numbering import assign_surrogate_keys
from seriesmart.operators.views import collect_complete_histories
from seriesmart.sources.files import materialize

BUCKET_SIZE = 2048
TREE_DEPTH = 62

MATCHES_SCHEMA = "series string, neighbour string, correlation double"


def similar_series(
    points: DataFrame,
    start: date,
    end: date,
    k: int = 5,
    tolerance: float = 0.02,
    recall: float = 0.95,
) -> DataFrame:
    """Find the `k` nearest neighbours by correlation of monthly log changes, for series with no gaps in the range."""
    vectors = normalized_growth_vectors(
        collect_complete_histories(points.where("data > 0"), start, end), 1
    )
    return nearest_neighbours(vectors, k, tolerance, recall)


def nearest_neighbours(
    vectors: DataFrame,
    k: int,
    tolerance: float,
    recall: float,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Find `k` neighbours for each (`series`, unit `vector`) row, ranked by descending dot product.

    The search stops once doubling the trees changes at least a `recall` fraction of rows by at most `tolerance`.
    """
    if bucket_size < 2 * (k + 1):
        raise ValueError("half a bucket must hold a series and its neighbours")
    vectors = materialize(vectors.withColumn("row_no", F.monotonically_increasing_id()))
    dim_stats = (
        vectors.select(F.posexplode("vector"))
        .groupBy("pos")
        .agg(F.avg("col"), F.count("*"))
        .collect()
    )
    centroid = np.array([mean for _, mean, _ in sorted(dim_stats)])
    n_series = dim_stats[0][2] if dim_stats else 1
    n_buckets = math.ceil(n_series / bucket_size)

    def rank_bucket(bucket: pd.DataFrame) -> pd.DataFrame:
        return _bucket_neighbours(bucket.sort_values("place"), k)

    def search(trees: range) -> DataFrame:
        ranked = assign_surrogate_keys(
            _compute_tree_paths(vectors, centroid, trees),
            "place",
            ["tree", "path", "series"],
        ).rows
        bucket_id = F.expr(f"(place - 1) * {n_buckets} div {n_series}")
        # The vectors make up most of the data size, so join them back only after sorting the paths.
        joined = vectors.join(ranked.select("row_no", "place").hint("merge"), "row_no")
        return (
            joined.select("series", "vector", "place")
            .groupBy(bucket_id)
            .applyInPandas(rank_bucket, MATCHES_SCHEMA)
        )

    if n_buckets == 1:
        return _top_k_matches(search(range(1)), k)
    n_trees, stable_ratio = 2, 0.0
    top_k = materialize(_top_k_matches(search(range(n_trees)), k))
    while stable_ratio < recall:
        previous = top_k.selectExpr("series", "rank_no", "correlation AS before")
        top_k = materialize(
            _top_k_matches(
                search(range(n_trees, 2 * n_trees)).unionByName(top_k.drop("rank_no")),
                k,
            )
        )
        is_stable = F.expr(f"int(correlation - before <= {tolerance})")
        n_trees = 2 * n_trees
        stable_ratio = (
            top_k.join(previous, ["series", "rank_no"]).agg(F.avg(is_stable)).first()[0]
        )
    return top_k


def _compute_tree_paths(
    vectors: DataFrame, centroid: np.ndarray, trees: range
) -> DataFrame:
    """Return one row per vector and `tree`; each bit of `path` records which side of a hyperplane the vector is on."""

    @F.pandas_udf("array<long>")
    def hash_vectors(batch: pd.Series) -> pd.Series:
        centred = np.stack(batch) - centroid
        bits = 1 << np.arange(TREE_DEPTH)
        planes = (
            np.random.default_rng(tree).normal(size=(len(centroid), TREE_DEPTH))
            for tree in trees
        )
        return pd.Series(
            list(
                np.column_stack([(centred @ normals > 0) @ bits for normals in planes])
            )
        )

    return vectors.select(
        "series", "row_no", F.posexplode(hash_vectors("vector")).alias("tree", "path")
    )


def _bucket_neighbours(bucket: pd.DataFrame, k: int) -> pd.DataFrame:
    """Return the exact `k` nearest neighbours of each series within the bucket."""
    vectors = np.stack(bucket["vector"])
    names = bucket["series"].to_numpy()
    k = min(k, len(bucket) - 1)
    similarity = vectors @ vectors.T
    np.fill_diagonal(similarity, -np.inf)
    nearest = np.argpartition(-similarity, k, axis=1)[:, :k]
    scores = np.clip(np.take_along_axis(similarity, nearest, axis=1), -1, 1)
    return pd.DataFrame(
        {
            "series": names.repeat(k),
            "neighbour": names[nearest.ravel()],
            "correlation": scores.ravel(),
        }
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("series").orderBy(
        F.desc("correlation"), "neighbour"
    )
    deduplicated = matches.repartition("series").dropDuplicates(["series", "neighbour"])
    return deduplicated.withColumn("rank_no", F.row_number().over(rank_window)).where(
        f"rank_no <= {k}"
    )
