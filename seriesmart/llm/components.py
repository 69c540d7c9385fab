"""Cluster near-duplicates by finding connected components over edges between exact-duplicate groups."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.llm.tables import skew_join_with_counts, saved
from seriesmart.operators.graph import connected_components

LINKS_PER_TASK = 1_000_000


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge edges into a union-find forest in which each node is labelled with the minimum node of its tree."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def components(edges: DataFrame) -> DataFrame:
    """Compute connected components of materialized (`node`, `other`) edges, as one (`node`, `leader`) row per node.

    Each task first contracts its edges to star graphs with the same connectivity, reducing distributed iterations.
    """
    n_tasks = edges.count() // LINKS_PER_TASK + 1
    star_edges = saved(
        edges.select("node", "other")
        .coalesce(n_tasks)
        .mapInArrow(_contract_to_stars, "node long, other long")
    )
    return connected_components(star_edges).withColumnRenamed("member", "node")


def with_component_ids(nodes: DataFrame, leaders: DataFrame) -> DataFrame:
    """Add `component_id` to (`node`, `first_id`) rows: the minimum `first_id` among nodes with the same leader."""
    members = saved(leaders.join(nodes.select("node", "first_id"), "node"))
    min_ids = saved(
        members.groupBy("leader").agg(
            F.min("first_id").alias("lowest"), F.count("*").alias("count")
        )
    )
    labelled = nodes.join(
        skew_join_with_counts(members, min_ids, "leader").select("node", "lowest"),
        "node",
        "left",
    )
    return labelled.withColumn("component_id", F.coalesce("lowest", "first_id")).drop(
        "lowest"
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        if sum(edges.shape[1] for edges in buffer) >= LINKS_PER_TASK:
            yield _build_star_edges(np.hstack(buffer))
            buffer = []
    if buffer:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = nodes[merge_labels(np.arange(len(nodes)), *endpoints.reshape(2, -1))]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "other": roots[nodes != roots]}
    )
