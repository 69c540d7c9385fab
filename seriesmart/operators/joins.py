"""Helpers for joining a large, possibly skewed table with a lookup table."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.sources.files import materialize

# A key is hot if its row count exceeds this fraction of an average shuffle partition.
HOT_SHARE = 0.25

ROWS_PER_TASK = 500_000
# A key with more rows than this is pre-aggregated before `repartition_by_row_count` sends them all to one task.
CROWDED_ROWS = 50_000

# The Bloom filter is a table of 64-bit words. At the size limit it has more false positives, but no false negatives.
KEYS_PER_WORD = 6
MAX_FILTER_WORDS = 1 << 20


def broadcast_limit(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the broadcast threshold."""
    size_bytes = int(
        str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return size_bytes <= broadcast_limit(table.sparkSession)


def is_small_lookup(lookup: DataFrame, n_rows: int) -> bool:
    """Return whether a lookup table of `n_rows` rows is within both `ROWS_PER_TASK` and the broadcast threshold.

    The size estimate is based on compressed files, and a table of codes can be eighty times larger in memory.
    """
    return n_rows <= ROWS_PER_TASK and fits_broadcast(lookup)


def with_runtime_stats(table: DataFrame) -> DataFrame:
    """Materialize a derived lookup table so the planner can choose a join strategy from its actual size.

    After a join, filter or aggregation Spark's estimate is far too high, and it would shuffle the large
    side before learning the actual size. A table already estimated to be broadcastable is returned as is.
    """
    return table if fits_broadcast(table) else materialize(table)


def repartition_by_row_count(
    rows: DataFrame, n_rows: int, key: Sequence[str]
) -> DataFrame:
    """Repartition about `n_rows` rows by `key` into partitions of `ROWS_PER_TASK`, or smaller if cores would be idle.

    Spark sizes tasks by compressed bytes, and these rows are up to thirty times larger in a sort or hash table.
    """
    n_partitions = max(
        math.ceil(n_rows / ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return rows.repartition(n_partitions, *key)


def with_may_match(rows: DataFrame, lookup: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add `may_match`: true for every row whose key is in the materialized `lookup`, and for a few false positives.

    Uses a Bloom filter of bounded size, so `rows` isn't shuffled. The key types must match on both sides.
    """
    n_words = min(lookup.count() // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    key_hash = f"xxhash64({', '.join(key)})"
    word_index = F.expr(f"pmod(shiftright({key_hash}, 18), {n_words})").alias(
        "filter_word"
    )
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = lookup.groupBy(word_index).agg(F.bit_or(mask).alias("filter_bits"))
    joined = rows.select("*", word_index, mask.alias("own_bits")).join(
        F.broadcast(bloom_filter), "filter_word", "left"
    )
    return joined.select(
        *rows.columns,
        F.expr("(nvl(filter_bits, 0L) & own_bits) = own_bits AS may_match"),
    )


def bloom_prefilter(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Drop the rows that a Bloom filter of `lookup` rules out, so an exact join shuffles only possible matches."""
    return with_may_match(rows, lookup, key).filter("may_match").drop("may_match")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: str,
    how: str = "left",
    counted_in: DataFrame | None = None,
    hot: DataFrame | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Inner or left join `rows` with `lookup` on `key`, salting hot keys to avoid skewed tasks.

    Salting is skipped if Spark will broadcast the lookup table. Otherwise the rows of each hot key, including
    null, are salted with a hash of `spread_by`, and only those keys' lookup rows are replicated.

    `counted_in` is an optional cheaper table with the same keys as `rows`, used to detect hot keys. `hot` is an
    optional `find_hot_keys` result for a join that is known to need a shuffle. If `n_rows` is given, the shuffle
    is sized by `repartition_by_row_count`.
    """
    key = list(key)
    if hot is None and fits_broadcast(lookup):
        return rows.join(lookup, key, how)
    if hot is None:
        hot = find_hot_keys(rows if counted_in is None else counted_in, key)
    hot = hot.filter("ways > 1").select(F.struct(*key).alias("hot_key"), "ways")

    def with_salt_count(table: DataFrame) -> DataFrame:
        return table.join(
            F.broadcast(hot), F.struct(*key) == F.col("hot_key"), "left"
        ).drop("hot_key")

    salted = with_salt_count(rows).withColumn(
        "salt", F.expr(f"pmod(xxhash64({spread_by}), coalesce(ways, 1))")
    )
    replicated = with_salt_count(lookup).withColumn(
        "salt", F.expr("explode(sequence(0L, coalesce(ways, 1) - 1))")
    )
    if n_rows is not None:
        salted = repartition_by_row_count(salted, n_rows, [*key, "salt"])
    return (
        salted.drop("ways")
        .join(replicated.drop("ways"), [*key, "salt"], how)
        .drop("salt")
    )


def find_hot_keys(rows: DataFrame, key: Sequence[str], n_joins: int = 1) -> DataFrame:
    """Find the most frequent keys, their salt bucket counts (`ways`) and the total row count (`n_rows`) in one scan.

    Returns at most `shuffle partitions / HOT_SHARE` keys. `rows` may be the union of the keys of `n_joins` joins,
    in which case that limit is multiplied by `n_joins`.
    """
    max_hot_keys = int(
        n_joins
        * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        / HOT_SHARE
    )
    counts = (
        rows.groupBy(*key)
        .count()
        .rollup(F.struct(*key).alias("key"))
        .agg(F.sum("count").alias("count"))
    )
    # The rollup's grand total is the largest of these counts.
    top_counts = materialize(counts.orderBy(F.desc("count")).limit(max_hot_keys + 1))
    total = top_counts.agg(F.max("count")).scalar()
    n_salts = F.ceil(F.col("count") / F.greatest(total / max_hot_keys, F.lit(1.0)))
    return top_counts.filter("key IS NOT NULL").select(
        "key.*", n_salts.alias("ways"), total.alias("n_rows")
    )
