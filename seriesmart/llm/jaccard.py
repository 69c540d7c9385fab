"""An exact Jaccard similarity join on word shingle sets, using parity sketches (see `parity`).

Two sets that meet the threshold differ in at most d sketch blocks, where d depends on their size band. By the
pigeonhole principle, they share at least one of any d + 1 blocks. The join applies this in two steps:

1. Prefiltering: a set with more than d unique blocks cannot match. One aggregation prunes most of a corpus.
2. Prefix filtering: the remaining sets are deduplicated, and each is assigned to the buckets of its d + 1 rarest
   blocks. Boilerplate therefore creates a bucket only for documents that contain little else.

Buckets with the same first set are merged, so near duplicates are compared a few times rather than once per
block. A task compares a bucket's folded sketches, and intersects only the sets within the Hamming distance bound.
Oversized buckets are split into tiles. Shingles are compared by their 64-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.llm.arrays import (
    mix64,
    counts_to_offsets,
    to_struct_array,
    explode_lists,
)
from seriesmart.llm.components import components, with_component_ids
from seriesmart.llm.parity import BANDS_SCHEMA, Sketcher, shingle_sets
from seriesmart.llm.tables import (
    ROW_KEY,
    expand_struct,
    filter_singleton_keys,
    skew_join_with_counts,
    pack_docs,
    row_key,
    saved,
    unpack_docs,
)
from seriesmart.llm.text import text_udf
from seriesmart.operators.joins import bloom_prefilter, with_may_match
from seriesmart.sources.files import scratch_scope

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TILE_SHINGLES = 1 << 17

# Added to each set's shingle count when sizing tiles, to limit the number of tiny sets per tile.
SET_OVERHEAD = 64

SHINGLE_SUMMARY_SCHEMA = (
    "n_shingles long, sum long, second_sum long, shingles array<long>"
)


class SimilarPairs(NamedTuple):
    """`members`: (`doc_id`, `n_shingles`, `class_id`, `n_links`). `pairs`: (`class_id`, `other_id`, `jaccard`)."""

    members: DataFrame
    pairs: DataFrame


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the lowest id in its connected component.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text's set is its distinct n-grams of `shingle_words`
    words; a shorter text is one shingle. Two rows match if the Jaccard similarity of their sets is at least
    `threshold`. Pairs that are already connected are skipped, so a large group of near duplicates takes linear time.

    Texts that are null or have no words never match. Duplicate rows each get a result. A row with a null id is matched
    normally, and its `component_id` is null if its component has no id. Empty input returns no rows.
    """
    join = _Join.of(docs, shingle_words, threshold, tile_shingles)
    labelled = join.for_every_row(
        saved(with_component_ids(join.sets.drop("shingles"), join.leaders()))
    )
    return labelled.selectExpr(
        "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
    )


def similar_pairs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    tile_shingles: int = TILE_SHINGLES,
) -> SimilarPairs:
    """Return all matches as defined by `near_duplicate_groups`, without expanding identical sets into pairs.

    Rows with the same non-empty set form a class, identified by their lowest id. `pairs` lists each matching pair of
    classes once, lower id first, and `n_links` counts the other rows that a row matches.
    """
    join = _Join.of(docs, shingle_words, threshold, tile_shingles)
    edges = join.all_links()
    for side in ("node", "other"):
        edges = edges.join(
            join.sets.selectExpr(
                f"node {side}", f"first_id {side}_id", f"count {side}_count"
            ),
            side,
        )
    edges = saved(edges)
    endpoints = edges.selectExpr(
        "stack(2, node, other_count, other, node_count) AS (node, partners)"
    )
    link_counts = endpoints.groupBy("node").agg(F.sum("partners").alias("partners"))
    members = join.for_every_row(
        saved(join.sets.drop("shingles").join(link_counts, "node", "left"))
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(first_id, doc_id) class_id",
        "nvl(partners, 0) + nvl(count, 1) - 1 n_links",
    )
    pairs = edges.selectExpr("array_sort(array(node_id, other_id)) AS ids", "jaccard")
    return SimilarPairs(
        members, pairs.selectExpr("ids[0] AS class_id", "ids[1] AS other_id", "jaccard")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) from each of the `near_duplicate_groups`.

    Ties are broken by text hash, and arbitrarily among rows with the same id and text. Rows without words belong
    to no group, so they are all kept. Empty input returns no rows.
    """
    rows = pack_docs(docs, *row_key(docs))
    duplicate_keys = _find_duplicate_keys(docs, shingle_words, threshold)
    deduplicated = rows.join(duplicate_keys, ROW_KEY, "left_anti")
    survivor_keys = duplicate_keys.filter("one_stays")
    if not survivor_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            rows.join(survivor_keys, ROW_KEY, "left_semi").dropDuplicates(ROW_KEY)
        )
    return unpack_docs(deduplicated)


@scratch_scope(keep_last=True)
def _find_duplicate_keys(
    docs: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return each `ROW_KEY` with rows to drop. `one_stays` flags keys that rank first in their group and keep a row."""
    join = _Join.of(docs, shingle_words, threshold, TILE_SHINGLES)
    ranked = join.sets.selectExpr("digest", "node", "count", "first_rank AS first_id")
    rows = join.for_every_row(saved(with_component_ids(ranked, join.leaders()))).filter(
        "digest IS NOT NULL"
    )
    key_counts = (
        rows.selectExpr("rank.*", "rank = component_id AS one_stays")
        .groupBy(*ROW_KEY, "one_stays")
        .count()
    )
    return saved(key_counts.filter("count > 1 OR NOT one_stays").drop("count"))


@dataclass(frozen=True)
class _Join:
    """Similarity join state. `rows` has each document's `rank` and set `digest` (null if it cannot match). `sets` has
    one `node` per digest, and `members` lists the nodes of each bucket with more than one node.
    """

    sketcher: Sketcher
    tile_shingles: int
    rows: DataFrame
    sets: DataFrame
    members: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, shingle_words: int, threshold: float, tile_shingles: int
    ) -> "_Join":
        if shingle_words < 1 or not 0.5 <= threshold <= 1:
            raise ValueError(
                "a shingle has at least one word, and the threshold is between 0.5 and 1"
            )
        sketcher = Sketcher(Fraction(threshold).limit_denominator(10**6))
        with scratch_scope(keep_last=True):
            rows = saved(_prefilter_documents(docs, sketcher, shingle_words))
        sets = (
            rows.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("first_id"),
                F.min("rank").alias("first_rank"),
                F.count("*").alias("count"),
                F.first("shingles").alias("shingles"),
            )
        )
        sets = saved(sets.withColumn("node", F.monotonically_increasing_id()))
        return cls(
            sketcher,
            tile_shingles,
            rows.drop("shingles"),
            sets,
            _assign_buckets(sets, sketcher, tile_shingles),
        )

    def leaders(self) -> DataFrame:
        """Return the connected components of the matched nodes.

        The first pass compares sets within each tile and against the bucket's hub (its most typical set), connecting
        near duplicates across tiles. The second compares sets outside an oversized bucket's largest component to all.
        """
        tile_sql = "explode(if(node = hub, sequence(0L, n_tiles - 1), array(pmod(xxhash64(node), n_tiles)))) AS tile"
        tasks = self.members.selectExpr("bucket", "node", "node AS leader", tile_sql)
        leaders = components(
            saved(
                self._compare(
                    tasks.selectExpr("*", "tile low", "tile high"), spanning=True
                )
            )
        )
        oversized = self.members.filter("n_tiles > 1").select(
            "bucket", "node", "weight"
        )
        if oversized.isEmpty():
            return leaders
        oversized = saved(
            oversized.join(leaders, "node", "left").withColumn(
                "leader", F.coalesce("leader", "node")
            )
        )
        component_sizes = oversized.groupBy("bucket", "leader").agg(
            F.sum("weight").alias("weight"), F.count("*").alias("count")
        )
        tile_layouts = component_sizes.groupBy("bucket").agg(
            F.max_by("leader", F.struct("weight", "leader")).alias("main"),
            F.ceil((F.sum("weight") - F.max("weight")) / self.tile_shingles).alias(
                "n_tiles"
            ),
            F.ceil(F.max("weight") / self.tile_shingles).alias("n_main_tiles"),
            F.sum("count").alias("count"),
        )
        tasks = _tile_pairs(
            skew_join_with_counts(
                oversized, saved(tile_layouts.filter("n_tiles > 0")), "bucket"
            )
        )
        extra_edges = self._compare(tasks, spanning=True).drop("jaccard")
        return components(saved(extra_edges.union(leaders.select("node", "leader"))))

    def all_links(self) -> DataFrame:
        singletons = self.members.selectExpr(
            "*", "node AS leader", "-1L AS main", "0L AS n_main_tiles"
        )
        return self._compare(_tile_pairs(singletons), spanning=False).distinct()

    def for_every_row(self, set_attributes: DataFrame) -> DataFrame:
        """Join `rows` to a saved table with one row per set. Rows that cannot match get nulls in the added columns."""
        joined = skew_join_with_counts(
            self.rows.filter("digest IS NOT NULL"), set_attributes, "digest"
        )
        return joined.unionByName(
            self.rows.filter("digest IS NULL"), allowMissingColumns=True
        )

    def _compare(self, tasks: DataFrame, spanning: bool) -> DataFrame:
        sketcher = self.sketcher

        def compare(tiles: pa.Table) -> pa.Table:
            return _find_edges(tiles, sketcher, spanning)

        tasks = saved(tasks)
        joined = tasks.join(
            bloom_prefilter(self.sets.select("node", "shingles"), tasks, ["node"]),
            "node",
        )
        return joined.groupBy("bucket", "low", "high").applyInArrow(
            compare, "node long, other long, jaccard double"
        )


def _prefilter_documents(docs: DataFrame, sketcher: Sketcher, width: int) -> DataFrame:
    """Return each row's `rank` and `n_shingles`, plus `digest` and `shingles` unless it has too many unique blocks.

    A Bloom filter selects the candidates to avoid shuffling text. Its few false positives produce no matches.
    """
    sketch_udf = text_udf(
        lambda texts: sketcher.blocks(*shingle_sets(texts, width)), BANDS_SCHEMA
    )
    keyed = docs.select("doc_id", "text", *row_key(docs))
    bands = keyed.select(*ROW_KEY, F.inline(sketch_udf("text")))
    blocks = bands.select(*ROW_KEY, "band", F.explode("blocks").alias("block"))
    counts = filter_singleton_keys(blocks, ["block"]).groupBy(*ROW_KEY, "band").count()
    unique_counts = saved(
        counts.groupBy(*ROW_KEY).agg(
            F.collect_list(F.struct("band", "count")).alias("lone")
        )
    )

    @F.arrow_udf("boolean")
    def is_candidate(sizes: pa.Array, unique_counts: pa.Array) -> pa.Array:
        return pa.array(_candidate_mask(sketcher, sizes.to_numpy(), unique_counts))

    size_udf = text_udf(
        lambda texts: pa.array(shingle_sets(texts, width)[1], pa.int64()), "long"
    )
    doc_stats = keyed.select(
        "doc_id", *ROW_KEY, size_udf("text").alias("n_shingles")
    ).join(unique_counts, ROW_KEY, "left")
    doc_stats = saved(
        doc_stats.withColumn("may_link", is_candidate("n_shingles", "lone")).drop(
            "lone"
        )
    )
    candidates = doc_stats.filter("may_link")
    summary_udf = text_udf(partial(_summarise_shingles, width), SHINGLE_SUMMARY_SCHEMA)
    rank = F.struct(F.isnull("doc_id").alias("lacks_id"), *ROW_KEY).alias("rank")
    pruned = (
        with_may_match(doc_stats, candidates, ROW_KEY)
        .filter("NOT may_match")
        .select("doc_id", rank, "n_shingles")
    )
    summaries = bloom_prefilter(keyed, candidates, ROW_KEY).select(
        "doc_id", rank, expand_struct(summary_udf("text"))
    )
    return summaries.selectExpr(
        "doc_id",
        "rank",
        "n_shingles",
        "if(size(shingles) > 0, struct(sum, second_sum), NULL) AS digest",
        "shingles",
    ).unionByName(pruned, allowMissingColumns=True)


def _candidate_mask(
    sketcher: Sketcher, sizes: np.ndarray, unique_counts: pa.ListArray
) -> np.ndarray:
    counts, row_ids = explode_lists(unique_counts)
    n_unique_blocks = np.zeros((len(sizes), len(sketcher.band_tops)), np.int64)
    n_unique_blocks[row_ids, counts.field("band").to_numpy()] = counts.field(
        "count"
    ).to_numpy()
    set_ids, bands, max_diffs = sketcher.bands(sizes)
    return (
        np.bincount(
            set_ids[n_unique_blocks[set_ids, bands] <= max_diffs], minlength=len(sizes)
        )
        > 0
    )


def _summarise_shingles(width: int, texts: pa.Array) -> pa.StructArray:
    shingles, sizes = shingle_sets(texts, width)
    offsets = counts_to_offsets(sizes)
    sums = [
        np.diff(np.cumsum(np.insert(values, 0, 0))[offsets]).view(np.int64)
        for values in (shingles, mix64(shingles))
    ]
    shingle_lists = pa.ListArray.from_arrays(offsets, shingles.view(np.int64))
    return to_struct_array(
        n_shingles=sizes, sum=sums[0], second_sum=sums[1], shingles=shingle_lists
    )


@scratch_scope(keep_last=True)
def _assign_buckets(
    sets: DataFrame, sketcher: Sketcher, tile_shingles: int
) -> DataFrame:
    """Return (`bucket`, `node`, `weight`) rows, with each bucket's `n_tiles` and `hub` (its most typical set)."""

    @F.arrow_udf(BANDS_SCHEMA)
    def sketch_udf(shingles: pa.Array) -> pa.Array:
        batches = [
            shingles[start : start + 256] for start in range(0, len(shingles), 256)
        ]
        return pa.concat_arrays(
            [sketcher.blocks(*_flatten_shingles(batch)) for batch in batches]
        )

    weight = (F.size("shingles") + SET_OVERHEAD).alias("weight")
    bands = saved(sets.select("node", weight, F.inline(sketch_udf("shingles"))))
    blocks = bands.selectExpr(
        "node",
        "weight",
        "band",
        "size(blocks) - allowed - 1 spare",
        "explode(blocks) block",
    )
    shared_blocks = (
        blocks.groupBy("block")
        .agg(F.count("*").alias("count"), F.min("node").alias("bucket"))
        .filter("count > 1")
    )
    assignments = saved(
        skew_join_with_counts(blocks, saved(shared_blocks), "block")
        .groupBy("node", "weight", "band", "spare")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "bucket"))).alias("by_rarity")
        )
        .filter("size(by_rarity) > spare")
        .selectExpr(
            "*",
            "explode(array_distinct(slice(by_rarity, 1, size(by_rarity) - spare).bucket)) AS bucket",
        )
        .groupBy("bucket", "node", "weight")
        .agg(F.max(F.expr("size(by_rarity) - spare")).alias("typicality"))
    )
    buckets = assignments.groupBy("bucket").agg(
        F.count("*").alias("count"),
        F.ceil(F.sum("weight") / tile_shingles).alias("n_tiles"),
        F.max_by("node", "typicality").alias("hub"),
    )
    return saved(
        skew_join_with_counts(assignments, saved(buckets.filter("count > 1")), "bucket")
    )


def _tile_pairs(members: DataFrame) -> DataFrame:
    """Replicate each member to every (`low`, `high`) task for its tile, skipping pairs within the `main` component."""
    tile = "if(leader = main, n_tiles + pmod(xxhash64(node), greatest(n_main_tiles, 1)), pmod(xxhash64(node), n_tiles))"
    partners = "explode(sequence(0L, n_tiles - 1 + if(leader = main, 0, n_main_tiles))) AS partner"
    paired = members.selectExpr("bucket", "node", "leader", f"{tile} AS tile", partners)
    return paired.selectExpr(
        "* EXCEPT (partner)",
        "least(tile, partner) AS low",
        "greatest(tile, partner) AS high",
    )


def _flatten_shingles(shingles: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return shingles.flatten().to_numpy().view(
        np.uint64
    ), shingles.value_lengths().to_numpy().astype(np.int64)


def _find_edges(tiles: pa.Table, sketcher: Sketcher, spanning: bool) -> pa.Table:
    """Return matching pairs within a tile or between two. If `spanning`, skip sets that are already connected."""
    shingles, sizes = _flatten_shingles(tiles["shingles"].combine_chunks())
    nodes, tile, low, high = (
        tiles[name].to_numpy() for name in ("node", "tile", "low", "high")
    )
    labels = tiles["leader"].to_numpy().copy()
    sketches = sketcher.folded(shingles, sizes)
    sets = np.split(shingles, counts_to_offsets(sizes)[1:-1])
    is_pending, edges = tile == high, []
    for row in np.flatnonzero(tile == low):
        is_pending[row] = False
        candidates = np.flatnonzero(is_pending & (labels != labels[row]))
        distances = np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(
            axis=1, dtype=np.int64
        )
        candidates = candidates[
            distances <= sketcher.max_difference(sizes[row], sizes[candidates])
        ]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            nearest = sets[row].take(
                np.searchsorted(sets[row], sets[candidate]), mode="clip"
            )
            intersection_size = np.count_nonzero(nearest == sets[candidate])
            union_size = sizes[row] + sizes[candidate] - intersection_size
            if union_size - intersection_size <= sketcher.max_difference(
                sizes[row], sizes[candidate]
            ):
                edges.append(
                    (
                        *sorted((nodes[row], nodes[candidate])),
                        intersection_size / union_size,
                    )
                )
                if spanning:
                    labels[labels == labels[candidate]] = labels[row]
                    candidates = candidates[labels[candidates] != labels[row]]
    edge_type = pa.struct(
        [("node", pa.int64()), ("other", pa.int64()), ("jaccard", pa.float64())]
    )
    return pa.Table.from_struct_array(pa.array(edges, edge_type))
