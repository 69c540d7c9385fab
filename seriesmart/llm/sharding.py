"""Partition an ordered corpus into shards, minimizing the size of the largest shard.

Groups of rows that must share a shard occupy consecutive ranges of offsets. A capacity is feasible if greedily
filling the shards up to it covers all groups, and a binary search finds the smallest feasible capacity.

The search needs only the groups at the split points. It assumes that a range it hasn't fetched can be split
anywhere, a relaxation that never rules out a feasible capacity. Spark then fetches the groups near the proposed
split points, and the search repeats until all of them fall on group boundaries. The resulting capacity is both
feasible and a lower bound. Rows are processed with built-in DataFrame functions only.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmart.llm.tables import (
    with_range_buckets,
    pack_docs,
    bucket_totals,
    saved,
    unpack_docs,
    with_start_offsets,
)
from seriesmart.operators.numbering import assign_surrogate_keys
from seriesmart.sources.files import scratch_scope

# Approximate number of cells per lookup, or a few per shard if that is more. Each cell returns two groups.
CELLS_PER_LOOKUP = 16_384


def text_bytes() -> Column:
    """Return a document's size in a shard: the UTF-8 byte length of its text (0 if null) plus one for a separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def stored_order() -> Column:
    """Return a row's position in its input files. Pass it as `group` to preserve the order the rows were written in."""
    file = F.input_file_name()
    split = F.input_file_block_start()
    row = F.monotonically_increasing_id()
    return F.struct(file.alias("file"), split.alias("split"), row.alias("row"))


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    size: Column | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Add each row's zero-based `shard` and its contiguous, zero-based `slot` within that shard.

    Rows are ordered by `group`, then `doc_id`, nulls first, and rows with the same `group` share a shard. `group`
    defaults to a hash of the text, which randomizes the order and co-locates identical texts. `size` defaults to
    `text_bytes`. A size that is null or below 1 is treated as 1. Duplicate rows get consecutive slots.

    A group that exceeds the capacity gets its own shard, so that the others stay balanced. Trailing shards are
    empty if there are too few groups, and an empty input produces no rows.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    size = F.greatest(text_bytes() if size is None else size.cast("long"), F.lit(1))
    group = F.xxhash64("text") if group is None else group
    keyed = pack_docs(docs, size.alias("size"), group.alias("group"), F.col("doc_id"))
    rows, n_rows = assign_surrogate_keys(keyed, "place", ["group", "doc_id"])
    with scratch_scope():
        row_offsets = [0, *_rows_before_cuts(_group_extents(rows, n_rows), n_shards)]
    sharded = rows.withColumn("shard", _count_below(row_offsets[1:], F.col("place")))
    slot = F.col("place") - 1 - _long_array_literal(row_offsets)[F.col("shard")]
    return unpack_docs(sharded.withColumn("slot", slot), "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order yields slot order."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _group_extents(rows: DataFrame, n_rows: int) -> DataFrame:
    """Return each group's cumulative size offsets (`start`, `end`), `rows_before` and last row number (`place`)."""
    groups = rows.groupBy("group").agg(
        *map(F.expr, ("sum(size) AS size", "max(place) AS place", "count(*) AS count"))
    )
    groups = with_range_buckets(
        saved(groups.drop("group")).withColumn("stream", F.lit(0)), n_rows
    )
    with_offsets = with_start_offsets(groups, bucket_totals(groups))
    return saved(
        with_offsets.selectExpr(
            "start", "start + size AS end", "place - count AS rows_before", "place"
        )
    )


def _rows_before_cuts(extents: DataFrame, n_shards: int) -> list[int]:
    total_size, n_rows = extents.selectExpr(
        "coalesce(max(end), 0)", "coalesce(max(place), 0)"
    ).first()
    row_offsets, known_group_starts = {0: 0, total_size: n_rows}, set()
    split_points = [total_size * shard // n_shards for shard in range(n_shards)]
    while True:
        for start, end, start_row, end_row in _groups_near_cuts(
            extents, sorted({0, *split_points})
        ):
            row_offsets |= {start: start_row, end: end_row}
            known_group_starts.add(start)
        split_points, is_exact = _minimax_cuts(
            sorted(row_offsets), known_group_starts, n_shards
        )
        if is_exact:
            return [row_offsets[split_point] for split_point in split_points[:-1]]


def _minimax_cuts(
    boundaries: list[int], known_group_starts: set[int], n_shards: int
) -> tuple[list[int], bool]:
    """Return each shard's end offset at the smallest feasible capacity, and whether the result is exact.

    The result is exact if no end offset depends on unfetched groups. `boundaries` are the known group boundaries.
    Two adjacent boundaries enclose a single group if the first is in `known_group_starts`.
    """
    total_size = boundaries[-1]

    def pack_greedily(capacity: int) -> tuple[list[int], bool]:
        split_points, offset, is_exact = [], 0, True
        while offset < total_size and len(split_points) < n_shards:
            limit = min(offset + capacity, total_size)
            next_index = bisect_right(boundaries, offset)
            last_boundary = boundaries[bisect_right(boundaries, limit) - 1]
            if boundaries[next_index] > limit:
                offset, is_exact = (
                    boundaries[next_index],
                    is_exact and offset in known_group_starts,
                )
            elif last_boundary == limit or last_boundary in known_group_starts:
                offset = last_boundary
            else:
                offset, is_exact = limit, False
            split_points.append(offset)
        return split_points + [total_size] * (n_shards - len(split_points)), is_exact

    return pack_greedily(
        bisect_left(
            range(total_size),
            True,
            key=lambda capacity: pack_greedily(capacity)[0][-1] == total_size,
        )
    )


def _groups_near_cuts(
    extents: DataFrame, split_points: list[int]
) -> list[tuple[int, int, int, int]]:
    """Bin groups into cells by log distance from the nearest split point, and collect each cell's first and last."""
    midpoints = [(left + right) // 2 for left, right in pairwise(split_points)]
    cells_per_doubling = max(CELLS_PER_LOOKUP / (2 * 63 * len(split_points)), 0.25)
    with_nearest_split = extents.select(
        F.struct("*").alias("extent"),
        _count_below(midpoints, F.col("start")).alias("cut"),
    )
    distance = F.col("extent.start") - _long_array_literal(split_points)[F.col("cut")]
    cell = F.signum(distance) * F.ceil(F.log2(F.abs(distance) + 1) * cells_per_doubling)
    first_and_last = [
        F.struct(*(agg_fn(f"extent.{name}").alias(name) for name in extents.columns))
        for agg_fn in (F.min, F.max)
    ]
    return (
        with_nearest_split.groupBy("cut", cell)
        .agg(F.array(*first_and_last).alias("ends"))
        .select(F.inline("ends"))
        .collect()
    )


def _count_below(values: Sequence[int], limit: Column) -> Column:
    """Count the sorted `values` that are less than `limit`, using binary search."""
    steps = _long_array_literal(
        [1 << power for power in reversed(range(len(values).bit_length()))]
    ).cast("array<int>")
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(_long_array_literal(values), acc + step - 1) < limit, acc + step
        ).otherwise(acc),
    )


def _long_array_literal(values: Sequence[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})").cast(
        "array<long>"
    )
