"""Compute consecutive row numbers, ranks and exact medians without moving a whole table or group to one task.

Rows are range-partitioned on the full sort order, so a large group spans many partitions (blocks). The
blocks are materialized once, which fixes their boundaries. A row's number is then its offset within its
block plus the sizes of all preceding blocks.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seriesmart.operators.joins import with_runtime_stats
from seriesmart.sources.files import materialize

SortColumns = Sequence[str | Column]

# A slot encodes the block (partition id) in its upper bits and the row offset within the block in its lower 33.
ROW_OFFSET_BITS = 33
SLOT_BLOCK_EXPR = f"int(shiftright(slot, {ROW_OFFSET_BITS}))"


class NumberedRows(NamedTuple):
    rows: DataFrame
    last_id: int


def with_slots(df: DataFrame, order_by: SortColumns) -> DataFrame:
    """Add `slot`, a non-consecutive id that increases with `order_by`. Materialize the result before using it."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn("slot", F.monotonically_increasing_id())


def block_sizes(written: DataFrame) -> dict[int, int]:
    """Collect the row count of each block of a materialized `with_slots` table: one entry per partition."""
    return dict(written.groupBy(F.expr(SLOT_BLOCK_EXPR)).count().collect())


def slot_to_position(sizes: dict[int, int]) -> Column:
    """Return an expression that converts `slot` to a consecutive, 1-based row number."""
    offsets, preceding_rows = [], 0
    for block in range(max(sizes, default=0) + 1):
        offsets.append(f"{preceding_rows + 1 - (block << ROW_OFFSET_BITS)}L")
        preceding_rows += sizes.get(block, 0)
    return F.expr(f"slot + array({', '.join(offsets)})[{SLOT_BLOCK_EXPR}]")


def assign_surrogate_keys(
    df: DataFrame, id_column: str, order_by: SortColumns, last_id: int = 0
) -> NumberedRows:
    """Assign consecutive ids starting after `last_id`, in the given order."""
    written = materialize(with_slots(df, order_by))
    sizes = block_sizes(written)
    ids = (slot_to_position(sizes) + last_id).alias(id_column)
    return NumberedRows(written.select(ids, *df.columns), last_id + sum(sizes.values()))


def rank_within(
    df: DataFrame, group_by: Sequence[str], order_by: SortColumns, rank_column: str
) -> DataFrame:
    """Number the rows of each group from 1, like `row_number`, but scaling to groups of any size."""
    written = materialize(with_slots(df, [*group_by, *order_by]))
    keyed = written.withColumn("piece", _group_block_key(group_by))
    blocks = keyed.groupBy("piece").agg(
        F.count("*").alias("size"), F.min("slot").alias("first_slot")
    )
    running_total = F.sum("size").over(_group_blocks_window(group_by))
    offsets = with_runtime_stats(
        blocks.select(
            "piece", (running_total - F.expr("size + first_slot - 1")).alias("shift")
        )
    )
    return keyed.join(offsets, "piece").selectExpr(
        *df.columns, f"slot + shift AS {rank_column}"
    )


def exact_median(
    counts: DataFrame, group_by: Sequence[str], value_column: str, weight_column: str
) -> DataFrame:
    """Compute each group's exact `median` of `value_column`, weighted by the frequencies in `weight_column`.

    Only the one or two blocks that contain a group's midpoint are sorted again.
    """
    written = materialize(
        with_slots(
            counts.select(*group_by, value_column, weight_column),
            [*group_by, value_column],
        )
    )
    keyed = written.withColumn("piece", _group_block_key(group_by))
    running_window = _group_blocks_window(group_by)
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    median_blocks = (
        keyed.groupBy("piece")
        .agg(F.sum(weight_column).alias("size"))
        .withColumns(
            {
                "upto": F.sum("size").over(running_window),
                "total": F.sum("size").over(unbounded_window),
            }
        )
        .filter("total / 2 BETWEEN upto - size AND upto")
        .selectExpr("piece", "total / 2 - (upto - size) AS middle")
    )
    return (
        keyed.join(with_runtime_stats(median_blocks), "piece")
        .withColumn(
            "upto",
            F.sum(weight_column).over(Window.partitionBy("piece").orderBy("slot")),
        )
        .filter(f"middle BETWEEN upto - {weight_column} AND upto")
        .groupBy(*group_by)
        .agg(F.avg(value_column).alias("median"))
    )


def _group_block_key(group_by: Sequence[str]) -> Column:
    """Build a composite (group, block) key. Using a struct makes joins on it null-safe."""
    return F.struct(*group_by, F.expr(SLOT_BLOCK_EXPR).alias("block"))


def _group_blocks_window(group_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*(f"piece.{column}" for column in group_by)).orderBy(
        "piece.block"
    )
