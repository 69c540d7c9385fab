"""Tests for streaming sinks across micro-batches, covering late data, duplicates and restarts."""

from collections import Counter
from pathlib import Path

import pytest

from seriesmart import schemas
from seriesmart.sources.warehouse import Warehouse
from seriesmart.streaming import runner, sinks
from tests.support import (
    frame,
    make_timestamp,
    month,
    make_observations,
    collect_row_counts,
)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a helper that appends rows to the inbox and runs the stream to completion from its persisted state."""

    def run_stream(sink, batch_df=None, table=schemas.OBSERVATIONS):
        inbox_dir = str(tmp_path / "inbox")
        if batch_df is not None:
            batch_df.write.mode("append").parquet(inbox_dir)
        stream_df = runner.read_inbox(spark, inbox_dir, table)
        runner.start_stream(
            Warehouse(spark, warehouse.root), "test", stream_df, sink
        ).awaitTermination()

    return run_stream


def test_upsert_does_not_overwrite_newer_row_with_late_row(spark, warehouse, deliver):
    deliver(
        sinks.upsert_facts,
        make_observations(spark, (2, "AA", month(0), None), (2, "AA", month(12), 5.0)),
    )
    unaffected_files = {
        path for path in sinks.live_facts(warehouse).inputFiles() if "year=2021" in path
    }
    late_df = make_observations(
        spark, (1, "AA", month(0), 1.0), (1, "BB", month(0), 2.0), (1, "BB", None, 3.0)
    )
    deliver(sinks.upsert_facts, late_df)

    facts_df = sinks.live_facts(warehouse)
    assert collect_row_counts(facts_df, "series", "data", "run_id") == Counter(
        [("AA", None, 2), ("AA", 5.0, 2), ("BB", 2.0, 1)]
    )
    assert unaffected_files and unaffected_files <= set(facts_df.inputFiles())
    assert collect_row_counts(warehouse.read(schemas.REJECTED_ROWS), "data") == Counter(
        [(3.0,)]
    )


def test_micro_batches_append_until_partition_reaches_compaction_threshold(
    spark, warehouse, deliver
):
    def make_batch(run_id, month_offsets):
        return make_observations(
            spark,
            *((run_id, "AA", month(offset), float(run_id)) for offset in month_offsets)
        )

    deliver(sinks.upsert_facts, make_batch(1, range(13)))
    initial_files = set(warehouse.read(schemas.LIVE_FACTS).inputFiles())
    deliver(sinks.upsert_facts, make_batch(3, [0, 12]))
    stored_df = warehouse.read(schemas.LIVE_FACTS)
    assert initial_files < set(stored_df.inputFiles()) and stored_df.count() == 15

    deliver(sinks.upsert_facts, make_batch(2, [12]))
    assert collect_row_counts(warehouse.read(schemas.LIVE_FACTS), "year") == Counter(
        {(2020,): 13, (2021,): 1}
    )
    assert collect_row_counts(sinks.live_facts(warehouse), "year", "data") == Counter(
        {(2020, 1.0): 11, (2020, 3.0): 1, (2021, 3.0): 1}
    )


def test_late_rows_update_and_remove_revision_log_entries(spark, warehouse, deliver):
    observations_df = make_observations(
        spark,
        (1, "altered", month(0), 1.0),
        (3, "altered", month(0), 3.0),
        (1, "cancelled", month(12), 1.0),
        (2, "cancelled", month(12), 2.0),
        (2, "altered", month(0), 2.0),
        (1, "cancelled", month(12), 2.0),
    )

    def collect_revision_log():
        return collect_row_counts(
            sinks.revision_log(warehouse), "series", "previous_run_id", "run_id"
        )

    deliver(sinks.log_revisions, observations_df.filter("obs_id <= 4"))
    assert collect_revision_log() == Counter([("altered", 1, 3), ("cancelled", 1, 2)])
    deliver(sinks.log_revisions, observations_df.filter("obs_id > 4"))
    assert collect_revision_log() == Counter([("altered", 1, 2), ("altered", 2, 3)])


def test_dead_letters_are_deduplicated_across_micro_batches(spark, warehouse, deliver):
    # The API key is a dummy test value.
    failed_df = frame(
        spark,
        schemas.RESPONSES,
        [
            (
                1,
                1,
                "AA",
                0,
                ["A"],
                2023,
                2024,
                make_timestamp(1),
                None,
                "bad KEY=made-up",
            )
        ],
    )
    for _ in range(2):
        deliver(sinks.ingest_responses, failed_df, schemas.RESPONSES)
    assert collect_row_counts(
        warehouse.read(schemas.DEAD_LETTERS), "series", "error"
    ) == Counter([("A", "bad KEY=***")])


def test_replayed_micro_batch_is_counted_once(spark, warehouse, deliver):
    deliver(
        sinks.count_by_hour,
        make_observations(spark, (1, "AA", month(0), None), (1, None, month(0), 1.0)),
    )
    # Simulate a crash after the counts are published but before Spark commits the micro-batch.
    for commit_file in Path(warehouse.root, "_streams", "test", "commits").iterdir():
        commit_file.unlink()
    deliver(sinks.count_by_hour)
    assert collect_row_counts(warehouse.read(schemas.HOURLY_COUNTS)) == Counter(
        [("AA", make_timestamp(1), 2, 1, 1, 1)]
    )
