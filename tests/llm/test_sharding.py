import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from seriesmart.llm import sharding
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_and_check, documents
from tests.support import frame


def _assign_shards_greedily(sizes, capacity):
    shards, shard_size = [], 0
    for size in sizes:
        starts_new_shard = bool(shards) and shard_size + size > capacity
        shards.append(shards[-1] + starts_new_shard if shards else 0)
        shard_size = size if starts_new_shard else shard_size + size
    return shards


def _optimal_max_shard_size(sizes, n_shards):
    """Minimize the largest shard size over all contiguous partitions using dynamic programming."""
    prefix_sums = [0, *accumulate(sizes)]
    best = prefix_sums
    for _ in range(n_shards - 1):
        best = [
            min(
                max(best[split], prefix_sums[n] - prefix_sums[split])
                for split in range(n + 1)
            )
            for n in range(len(prefix_sums))
        ]
    return best[-1]


def _run_assign_shards(spark, sizes, n_shards):
    docs = frame(spark, "doc_id bigint, bytes bigint", enumerate(sizes)).repartition(3)
    return [
        row["shard"]
        for row in collect_and_check(
            sharding.assign_shards(docs, n_shards, F.col("bytes"), F.col("doc_id"))
        )
    ]


@pytest.mark.parametrize("n_shards", [1, 7])
def test_minimizes_max_shard_size_over_contiguous_partitions(spread_spark, n_shards):
    rng = random.Random(n_shards)
    sizes = [int(rng.paretovariate(1.5) * 10) for _ in range(200)]
    totals = Counter()
    for shard, size in zip(
        _run_assign_shards(spread_spark, sizes, n_shards), sizes, strict=True
    ):
        totals[shard] += size
    assert max(totals.values()) == _optimal_max_shard_size(sizes, n_shards)


def test_shard_boundaries_are_exact_with_small_lookup_size(spark, monkeypatch):
    monkeypatch.setattr(sharding, "CELLS_PER_LOOKUP", 1)
    rng = random.Random(3)
    sizes = [int(rng.paretovariate(1.2) * 10) for _ in range(20_000)]
    low, high = 0, sum(sizes)
    while low < high:
        mid = (low + high) // 2
        low, high = (
            (low, mid)
            if _assign_shards_greedily(sizes, mid)[-1] < 8
            else (mid + 1, high)
        )
    assert _run_assign_shards(spark, sizes, 8) == _assign_shards_greedily(sizes, low)


def test_oversized_group_gets_dedicated_shard(spark):
    assert _run_assign_shards(spark, [1, 1, 1, 1, 100, 1, 1], 4) == [
        0,
        0,
        1,
        1,
        2,
        3,
        3,
    ]


def test_edge_case_rows_get_contiguous_slots_and_duplicates_share_a_shard(
    spread_spark, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, *["a hot copy"] * 40, *map(str, range(60)), None]
    ids = [None, None, 5, 5, *range(6, len(texts) + 2)]
    sharded = sharding.assign_shards(
        documents(spread_spark, texts, ids).withColumn("SLOT", F.lit("old")), 5
    )
    rows = collect_and_check(sharded)
    assert (
        Counter(row["text"] for row in rows) == Counter(texts) and "SLOT" not in rows[0]
    )
    assert len({(row["text"], row["shard"]) for row in rows}) == len(set(texts))
    for shard, count in Counter(row["shard"] for row in rows).items():
        assert sorted(row["slot"] for row in rows if row["shard"] == shard) == list(
            range(count)
        )
    assert "Python" not in sharded._jdf.queryExecution().executedPlan().toString()

    sharding.write_shards(
        sharded.select("doc_id", "shard", "slot"), str(tmp_path / "shards")
    )
    assert spread_spark.read.parquet(str(tmp_path / "shards")).count() == len(texts)


def test_handles_fewer_groups_than_shards_and_empty_input(spark):
    assert _run_assign_shards(spark, [5, 3], 16) == [0, 1]
    assert _run_assign_shards(spark, [], 16) == []
