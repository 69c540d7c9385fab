"""DataFrame helpers shared by the corpus operators.

Operators pack each input row into a `doc` struct to avoid name collisions with their intermediate columns. Result
columns are appended at the end and replace any input columns of the same name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.sources.files import materialize

MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Two copies of each text batch and its hashes are held off-heap while an aggregation may be filling the heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
BUCKETS_PER_TASK = 4

# Join key for attaching intermediate results to their source row.
ROW_KEY = ["row_id", "row_tag"]


def pack_docs(docs: DataFrame, *columns: Column) -> DataFrame:
    return docs.select(F.struct("*").alias("doc"), *columns)


def unpack_docs(df: DataFrame, *result_cols: str) -> DataFrame:
    input_cols = [
        name
        for name in df.schema["doc"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col("doc").getField(name).alias(name) for name in input_cols), *result_cols
    )


def expand_struct(struct: Column) -> Column:
    """Expand a struct into columns, preventing the optimizer from duplicating its UDF in a downstream filter."""
    return F.inline(F.array(struct))


def row_key(docs: DataFrame) -> list[Column]:
    """Return the `ROW_KEY` columns: the document id and a 64-bit text hash to disambiguate null or duplicate ids.

    The key is shuffled with every fingerprint of a text, so a constant replaces the hash if the ids are unique.
    """
    row_id = F.coalesce("doc_id", F.lit(0)).alias("row_id")
    has_unique_ids = docs.groupBy(row_id).count().filter("count > 1").isEmpty()
    return [
        row_id,
        (F.lit(0) if has_unique_ids else F.xxhash64("text")).alias("row_tag"),
    ]


def saved(df: DataFrame) -> DataFrame:
    """Materialize `df` as a scratch table in the shared directory and clean up its shuffle files."""
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name) for name in MATERIALIZE_CONF}
    try:
        for name, value in MATERIALIZE_CONF.items():
            conf.set(name, value)
        return materialize(df)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def bucket_count(df: DataFrame) -> int:
    """Return the number of buckets needed for hash partitioning to balance shuffle tasks."""
    return BUCKETS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def filter_singleton_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the non-key columns of rows whose key occurs exactly once.

    This is a single aggregation, so a hot key is reduced to one row per task before the shuffle. Selecting the
    rows with duplicate keys instead would require a join over every row of a hot key.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    key_counts = df.groupBy(*key_cols).agg(
        F.count("*").alias("count"), *(F.min(name).alias(name) for name in value_cols)
    )
    return key_counts.filter("count = 1").select(*value_cols)


def skew_join_with_counts(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join `df` with a materialized lookup table, broadcasting hot keys to avoid skew.

    `lookup` must have one row per key, with the number of matching `df` rows in `count`. A key is hot if it has more
    than one bucket's share of the rows, so there are fewer than `bucket_count` hot keys.
    """
    total_rows = lookup.agg(F.sum("count")).first()[0] or 0
    hot_keys = F.broadcast(
        lookup.filter(F.col("count") > total_rows // bucket_count(df) + 1)
    )
    return df.join(hot_keys, key).unionByName(
        df.join(hot_keys, key, "left_anti").join(lookup, key)
    )


def with_range_buckets(df: DataFrame, n_positions: int) -> DataFrame:
    """Add `piece`, the row's range bucket within its `stream`, based on its `place` in [0, `n_positions`)."""
    width = n_positions // bucket_count(df) + 1
    return df.withColumn(
        "piece", F.struct("stream", F.expr(f"place div {width}").alias("number"))
    )


def bucket_totals(df: DataFrame) -> DataFrame:
    """For each bucket, sum `size` over its stream's earlier buckets (`piece_start`) and whole stream (`stream_size`)."""
    stream_window = Window.partitionBy("piece.stream")
    buckets = df.groupBy("piece").agg(F.sum("size").alias("size"))
    start = F.sum("size").over(stream_window.orderBy("piece.number")) - F.col("size")
    return buckets.select(
        "piece",
        start.alias("piece_start"),
        F.sum("size").over(stream_window).alias("stream_size"),
    )


def with_start_offsets(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add `start`, the exclusive prefix sum of `size` per stream, without sending a whole stream to one task."""
    bucket_window = (
        Window.partitionBy("piece")
        .orderBy("place", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.join(totals, "piece").withColumn(
        "start", F.sum("size").over(bucket_window) + F.expr("piece_start - size")
    )
