"""Exact near-duplicate detection for embeddings, with int8 dot products as a prefilter.

Identical vectors are deduplicated, and the distinct vectors are hash-partitioned into tiles. A unit vector u is
quantised to a scale times int8 codes, with a quantisation error of known norm e(u). By the Cauchy-Schwarz inequality

    cos(u, v) <= scale(u) * scale(v) * codes(u) . codes(v) + e(u) + (1 + e(u)) * e(v),

so a pair whose upper bound is below the threshold cannot match.

1. Candidate generation: each tile is quantised once and shuffled to the other tiles as one row of int8 codes. A task
   multiplies two tiles and returns the vectors that belong to a candidate pair.
2. Verification: only those vectors are shuffled in full precision, and only their candidate pairs are recomputed. A
   task returns match counts and a spanning forest, never the pairs themselves.

Every pair of tiles is compared, so the number of tasks is quadratic in the number of distinct vectors, while memory
and output size per task stay constant.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.llm.components import components, merge_labels, with_component_ids
from seriesmart.llm.tables import skew_join_with_counts, pack_docs, saved, unpack_docs
from seriesmart.sources.files import scratch_scope

THRESHOLD = 0.95
TILE_VALUES = 1 << 21

BLOCK_ROWS = 512
VALUES_PER_RECHECK = 1 << 19
# Exceeds the rounding error from computing the upper bound in single precision.
ROUNDING_TOLERANCE = 1e-5

TILE_SCHEMA = "tile int, length int, nodes array<long>, codes binary, scales array<float>, errors array<float>"
TASK_KEY = ["low", "high", "length"]


class Quantised(NamedTuple):
    """Normalised vectors approximated as `scales` times int8 `codes`, with quantisation error norms in `errors`."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        vectors, norms = Exact.of(vectors)
        unit_vectors = vectors / norms[:, None]
        scales = (np.abs(unit_vectors).max(axis=1) / 127).astype(np.float32)
        codes = np.rint(unit_vectors / scales[:, None])
        errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
        return cls(codes.astype(np.int8), scales, errors.astype(np.float32))

    def upper_bounds(self, rows: slice, columns: slice) -> np.ndarray:
        """Return an upper bound on the cosine similarity of each (row, column) pair, within `ROUNDING_TOLERANCE`."""
        # NumPy has no fast integer matrix multiplication, but floats represent these sums exactly.
        dtype = np.float32 if self.codes.shape[1] * 127**2 < 2**24 else np.float64
        bounds = self.codes[rows].astype(dtype) @ self.codes[columns].astype(dtype).T
        bounds *= self.scales[rows, None]
        bounds *= self.scales[columns]
        bounds += self.errors[rows, None]
        bounds += (1 + self.errors[rows].max()) * self.errors[columns]
        return bounds

    def possible_pairs(
        self, is_low: np.ndarray, is_self_join: bool, threshold: float
    ) -> Iterator[np.ndarray]:
        """Yield blocks of candidate (left, right) row pairs within a tile or between two, low tile rows first."""
        n_low = np.count_nonzero(is_low)
        for rows in _block_slices(0, n_low):
            for columns in _block_slices(
                rows.start if is_self_join else n_low, len(is_low)
            ):
                candidates = np.flatnonzero(
                    self.upper_bounds(rows, columns) >= threshold - ROUNDING_TOLERANCE
                )
                pairs = np.divmod(candidates, columns.stop - columns.start) + np.array(
                    [[rows.start], [columns.start]]
                )
                if (is_ordered := pairs[0] < pairs[1]).any():
                    yield pairs[:, is_ordered]


class Exact(NamedTuple):
    """Double-precision vectors and their L2 norms."""

    vectors: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Exact":
        # Scaling by a power of two preserves cosine similarity and prevents overflow or underflow when squaring.
        vectors = np.ldexp(
            vectors.astype(np.float64),
            -np.frexp(np.abs(vectors).max(axis=1))[1][:, None],
        )
        return cls(vectors, np.linalg.norm(vectors, axis=1))

    def cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        batch_size = VALUES_PER_RECHECK // self.vectors.shape[1] + 1
        batches = [
            slice(start, start + batch_size)
            for start in range(0, len(left), batch_size)
        ]
        dots = [
            np.einsum("ij,ij->i", self.vectors[left[batch]], self.vectors[right[batch]])
            for batch in batches
        ]
        return np.concatenate(dots) / (self.norms[left] * self.norms[right])


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = THRESHOLD, tile_values: int = TILE_VALUES
) -> DataFrame:
    """Add `n_links`, `component_id` and `kept` to (`vec_id`, `embedding`) rows.

    Two rows match if their double-precision cosine similarity is at least `threshold`; identical vectors always do.
    `n_links` counts a row's direct matches, `component_id` is the lowest id in its connected component, including
    its own, and `kept` flags the rows with that id. Each tile holds about `tile_values` vector elements.

    Vectors that are null, empty or zero, or contain a null or non-finite element, never match, and neither do
    vectors of different dimensions. Duplicate rows match each other. A row with a null id is matched normally, but
    is kept only if its component has no id. Empty input returns no rows.
    """
    is_valid_sql = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
    digest = F.when(
        F.expr(is_valid_sql),
        F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")),
    )
    rows = saved(pack_docs(vectors, digest.alias("digest")))
    valid = rows.filter("digest IS NOT NULL")
    labelled = skew_join_with_counts(
        valid, _label_duplicate_classes(valid, threshold, tile_values), "digest"
    )
    invalid = rows.filter("digest IS NULL").selectExpr(
        "doc", "0L AS n_links", "doc.vec_id AS component_id"
    )
    result = (
        labelled.select(*invalid.columns)
        .union(invalid)
        .withColumn("kept", F.expr("doc.vec_id <=> component_id"))
    )
    return unpack_docs(result, "n_links", "component_id", "kept")


@scratch_scope(keep_last=True)
def _label_duplicate_classes(
    valid: DataFrame, threshold: float, tile_values: int
) -> DataFrame:
    """Return the row `count`, `n_links` and `component_id` for each `digest`."""
    classes = valid.groupBy("digest", F.col("doc.embedding").alias("embedding"))
    classes = classes.agg(
        F.min("doc.vec_id").alias("first_id"), F.count("*").alias("count")
    )
    classes = saved(classes.withColumn("node", F.monotonically_increasing_id()))
    edges = saved(_find_edges(classes, threshold, tile_values))
    link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labelled = with_component_ids(classes.drop("embedding"), components(edges)).join(
        link_counts, "node", "left"
    )
    return saved(
        labelled.selectExpr(
            "digest",
            "count",
            "coalesce(n_links, 0) + count - 1 AS n_links",
            "component_id",
        )
    )


def _find_edges(classes: DataFrame, threshold: float, tile_values: int) -> DataFrame:
    """For each tile pair, return every matched `node`, its `n_links` there and its local component root, `other`."""

    def find_candidates(key: tuple[pa.Scalar, ...], tiles: pa.Table) -> pa.Table:
        return _find_candidates(tiles, key[0].as_py(), key[1].as_py(), threshold)

    def verify_candidates(key: tuple[pa.Scalar, ...], candidates: pa.Table) -> pa.Table:
        return _verify_candidates(candidates, key[0].as_py(), key[1].as_py(), threshold)

    n_values = classes.agg(F.sum(F.size("embedding"))).first()[0] or 0
    n_cores = classes.sparkSession.sparkContext.defaultParallelism
    n_tiles = max(math.ceil(n_values / tile_values), math.isqrt(4 * n_cores))
    partitioned = classes.selectExpr(
        "node",
        "count",
        "embedding",
        "size(embedding) AS length",
        f"int(pmod(xxhash64(digest), {n_tiles})) AS tile",
    )
    tiles = (
        partitioned.drop("count")
        .groupBy("tile", "length")
        .applyInArrow(_quantise_tile, TILE_SCHEMA)
    )
    paired = tiles.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1)))
    )
    tasks = paired.selectExpr(
        "* EXCEPT (partner)",
        "least(tile, partner) AS low",
        "greatest(tile, partner) AS high",
    )
    candidates = saved(
        tasks.groupBy(*TASK_KEY).applyInArrow(
            find_candidates, "node long, low int, high int"
        )
    )
    return (
        candidates.join(partitioned, "node")
        .groupBy(*TASK_KEY)
        .applyInArrow(verify_candidates, "node long, other long, n_links long")
    )


def _quantise_tile(key: tuple[pa.Scalar, ...], members: pa.Table) -> pa.Table:
    codes, scales, errors = Quantised.of(
        _flatten_to_numpy(members["embedding"]).reshape(len(members), -1)
    )
    arrays = {
        "nodes": members["node"].to_numpy(),
        "codes": codes.tobytes(),
        "scales": scales,
        "errors": errors,
    }
    return pa.table(
        {
            name: [value]
            for name, value in {"tile": key[0], "length": key[1], **arrays}.items()
        }
    )


def _find_candidates(
    tiles: pa.Table, low: int, high: int, threshold: float
) -> pa.Table:
    """Return the nodes in one or two `TILE_SCHEMA` rows whose upper bound reaches the threshold for some pair."""
    tiles = tiles.sort_by("tile")
    nodes, scales, errors = (
        _flatten_to_numpy(tiles[name]) for name in ("nodes", "scales", "errors")
    )
    codes = np.frombuffer(b"".join(tiles["codes"].to_pylist()), np.int8).reshape(
        len(nodes), -1
    )
    is_low = np.repeat(
        tiles["tile"].to_numpy() == low,
        [len(tile_nodes) for tile_nodes in tiles["nodes"]],
    )
    is_candidate = np.zeros(len(nodes), bool)
    for pairs in Quantised(codes, scales, errors).possible_pairs(
        is_low, low == high, threshold
    ):
        is_candidate[pairs] = True
    key_columns = {
        name: np.full(is_candidate.sum(), tile, np.int32)
        for name, tile in (("low", low), ("high", high))
    }
    return pa.table({"node": nodes[is_candidate], **key_columns})


def _verify_candidates(
    candidates: pa.Table, low: int, high: int, threshold: float
) -> pa.Table:
    candidates = candidates.sort_by("tile")
    n_rows = len(candidates)
    nodes = candidates["node"].to_numpy()
    class_sizes = candidates["count"].to_numpy()
    exact = Exact.of(_flatten_to_numpy(candidates["embedding"]).reshape(n_rows, -1))
    is_low = candidates["tile"].to_numpy() == low
    n_links = np.zeros(n_rows, np.int64)
    labels = np.arange(n_rows)
    for pairs in Quantised.of(exact.vectors).possible_pairs(
        is_low, low == high, threshold
    ):
        left, right = pairs[:, exact.cosines(*pairs) >= threshold]
        np.add.at(n_links, np.append(left, right), class_sizes[np.append(right, left)])
        labels = merge_labels(labels, left, right)
    matched = np.flatnonzero(n_links)
    return pa.table(
        {
            "node": nodes[matched],
            "other": nodes[labels[matched]],
            "n_links": n_links[matched],
        }
    )


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()


def _block_slices(start: int, stop: int) -> Iterator[slice]:
    return (
        slice(offset, min(offset + BLOCK_ROWS, stop))
        for offset in range(start, stop, BLOCK_ROWS)
    )
