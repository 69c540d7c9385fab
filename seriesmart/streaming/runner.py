"""Write streams to a warehouse with exactly-once semantics, and replay stored tables as streams."""

import math
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from seriesmart.schemas import Table
from seriesmart.sources import files
from seriesmart.sources.warehouse import Update, Warehouse

# Merges one micro-batch into the warehouse.
Sink = Callable[[Update, DataFrame], None]


def read_inbox(
    spark: SparkSession, inbox_dir: str, table: Table, files_per_portion: int = 1000
) -> DataFrame:
    """Stream Parquet files recursively from `inbox_dir`, using the table's declared schema."""
    reader = spark.readStream.schema(table.ddl)
    return reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_portion
    ).parquet(inbox_dir)


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    sink: Sink,
    interval: str | None = None,
) -> StreamingQuery:
    """Run `sink` on each micro-batch every `interval`. Without an interval, process all available data and stop.

    Spark replays a micro-batch if the query stopped before checkpointing it. The batch ID is committed atomically
    with the batch's writes, so replays are skipped. The checkpoint is stored in the warehouse under `name`.
    """
    marker_key = f"stream/{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > warehouse.mark(marker_key, -1):
            with warehouse.update() as update:
                sink(update, batch_df)
                update.mark(marker_key, batch_id)

    writer = stream_df.writeStream.foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=f"{warehouse.root}/_streams/{name}")


def replay_as_stream(
    warehouse: Warehouse, df: DataFrame, table: Table, sink: Sink, num_batches: int = 3
) -> None:
    """Replay `df` into `sink` as a stream that stops after each micro-batch and restarts from its checkpoint."""
    spark = warehouse.spark
    landing_dir = files.create_scratch_folder(spark, "landing")
    staging_dir = f"{landing_dir}/waiting"
    inbox_dir = f"{landing_dir}/inbox"
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_batches)).parquet(
        staging_dir
    )
    part_files = [
        name
        for name in files.list_names(spark, staging_dir)
        if name.startswith("part-")
    ]
    batch_boundaries = sorted(
        {len(part_files) * index // num_batches for index in range(num_batches + 1)}
    )
    for start, end in pairwise(batch_boundaries):
        for name in part_files[start:end]:
            files.move(spark, f"{staging_dir}/{name}", f"{inbox_dir}/{name}")
        stream_df = read_inbox(spark, inbox_dir, table, files_per_portion=end - start)
        start_stream(
            Warehouse(spark, warehouse.root), sink.__name__, stream_df, sink
        ).awaitTermination()
