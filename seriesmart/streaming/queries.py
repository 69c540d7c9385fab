"""Replay a snapshot's logs as streams, restarting after each micro-batch. Each query returns its final table."""

from pyspark.sql import DataFrame, SparkSession

from seriesmart import schemas
from seriesmart.sources import snapshot
from seriesmart.sources.warehouse import Warehouse
from seriesmart.streaming import sinks
from seriesmart.streaming.runner import Sink, replay_as_stream


def _run_stream(
    spark: SparkSession, data_dir: str, source_table: schemas.Table, sink: Sink
) -> Warehouse:
    warehouse = snapshot.create_snapshot_warehouse(spark, data_dir)
    replay_as_stream(
        warehouse,
        snapshot.read_table(spark, data_dir, source_table.name),
        source_table,
        sink,
    )
    return warehouse


def stream_upsert_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed observations into the stored facts and return the result."""
    return sinks.live_facts(
        _run_stream(spark, data_dir, schemas.OBSERVATIONS, sinks.upsert_facts)
    ).drop("year")


def stream_revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revision log of old and new values built from streamed observations."""
    warehouse = _run_stream(spark, data_dir, schemas.OBSERVATIONS, sinks.log_revisions)
    return sinks.revision_log(warehouse).drop("year")


def stream_responses_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value per series and period from streamed raw responses."""
    warehouse = _run_stream(spark, data_dir, schemas.RESPONSES, sinks.ingest_responses)
    return sinks.response_facts(warehouse).drop("run_id", "point_no", "year")


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts per dataset from streamed observations."""
    return _run_stream(spark, data_dir, schemas.OBSERVATIONS, sinks.count_by_hour).read(
        schemas.HOURLY_COUNTS
    )
