"""Tests for warehouse commits, fact table partitioning and scratch directories."""

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from seriesmart.schemas import DIM_MEASURE, DIM_SECTOR, FACT
from seriesmart.sources import files
from seriesmart.sources.warehouse import ConflictError, Warehouse
from tests.support import make_arrow_table, frame, collect_row_counts


def _make_dimension(spark, table, *ids):
    return frame(spark, table, [{table.id_column: member_id} for member_id in ids])


def _make_facts(spark, *rows):
    columns = ("prefix", "series_id", "date")
    return frame(spark, FACT, [dict(zip(columns, row, strict=True)) for row in rows])


def test_ensure_tables_preserves_existing_rows(spark, warehouse):
    assert warehouse.read(FACT).dtypes == list(FACT.types.items())
    with warehouse.update() as txn:
        txn.append(DIM_MEASURE, _make_dimension(spark, DIM_MEASURE, 4))
    warehouse.ensure_tables(DIM_MEASURE, FACT)
    reopened = Warehouse(spark, warehouse.root)
    assert reopened.has_table(FACT)
    assert (reopened.last_id(DIM_MEASURE), reopened.last_id(FACT)) == (4, 0)


def test_small_appends_are_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr("seriesmart.sources.warehouse.MAX_APPENDED_FOLDERS", 2)
    for member_id in range(3):
        with warehouse.update() as txn:
            txn.append(DIM_MEASURE, _make_dimension(spark, DIM_MEASURE, member_id))
    measures_df = warehouse.read(DIM_MEASURE)
    assert collect_row_counts(measures_df, "measure_id") == Counter([(0,), (1,), (2,)])
    assert len({Path(path).parent for path in measures_df.inputFiles()}) == 2


def test_only_fragmented_partitions_are_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr("seriesmart.sources.warehouse.MAX_APPENDED_FOLDERS", 2)
    for series_id, prefix in enumerate(["quiet", "busy", "busy", "other"]):
        with warehouse.update() as txn:
            txn.append(FACT, _make_facts(spark, (prefix, series_id, date(2023, 1, 1))))
    facts_df = warehouse.read(FACT)
    assert (facts_df.count(), len(facts_df.inputFiles())) == (4, 3)
    assert all("busy" in folder for folder in warehouse.superseded_folders(FACT))


def test_failed_transaction_commits_nothing(spark, warehouse):
    with pytest.raises(ZeroDivisionError), warehouse.update() as txn:
        txn.append(DIM_MEASURE, _make_dimension(spark, DIM_MEASURE, 1))
        txn.mark("done", 1 / 0)
    assert warehouse.read(DIM_MEASURE).isEmpty()
    assert len(warehouse.superseded_folders(DIM_MEASURE)) == 1


def test_concurrent_transactions_conflict_only_on_same_table(spark, warehouse):
    other_warehouse = Warehouse(spark, warehouse.root)
    with warehouse.update() as outer_txn, other_warehouse.update() as inner_txn:
        outer_txn.append(DIM_MEASURE, _make_dimension(spark, DIM_MEASURE, 1))
        inner_txn.append(DIM_SECTOR, _make_dimension(spark, DIM_SECTOR, 2))
    with pytest.raises(
        ConflictError
    ), warehouse.update() as outer_txn, other_warehouse.update() as inner_txn:
        outer_txn.append(DIM_SECTOR, _make_dimension(spark, DIM_SECTOR, 3))
        inner_txn.append(DIM_SECTOR, _make_dimension(spark, DIM_SECTOR, 4))
    assert collect_row_counts(
        other_warehouse.read(DIM_MEASURE), "measure_id"
    ) == Counter([(1,)])
    assert collect_row_counts(warehouse.read(DIM_SECTOR), "sector_id") == Counter(
        [(2,), (4,)]
    )


def test_external_files_are_read_in_place_and_never_modified(
    spark, warehouse, tmp_path
):
    external_path = tmp_path / "inherited.parquet"
    pq.write_table(make_arrow_table(DIM_SECTOR, [{"sector_id": 1}]), external_path)
    original_bytes = external_path.read_bytes()
    with warehouse.update() as txn:
        txn.adopt(DIM_SECTOR, str(external_path))
        txn.append(DIM_SECTOR, _make_dimension(spark, DIM_SECTOR, 2))
    assert collect_row_counts(warehouse.read(DIM_SECTOR), "sector_id") == Counter(
        [(1,), (2,)]
    )
    with warehouse.update() as txn:
        txn.replace(DIM_SECTOR, _make_dimension(spark, DIM_SECTOR, 3))
    assert collect_row_counts(warehouse.read(DIM_SECTOR), "sector_id") == Counter(
        [(3,)]
    )
    assert external_path.read_bytes() == original_bytes


def test_fact_partitions_are_sorted_pruned_and_replaced_independently(spark, warehouse):
    unsorted_rows = [
        ("01", series_id, date(2023, month, 1))
        for month in (3, 1, 2)
        for series_id in (9, 2, 5)
    ]
    with warehouse.update() as txn:
        txn.replace(
            FACT,
            _make_facts(
                spark, *unsorted_rows, ("01", 1, date(2022, 1, 1)), ("a/b", 1, None)
            ),
        )
    (path,) = Path(warehouse.root).glob("fact/*/prefix=01/year=2023/*.parquet")
    stored_rows = pq.ParquetFile(path).read(["series_id", "date"]).to_pylist()
    assert [tuple(row.values()) for row in stored_rows] == sorted(
        row[1:] for row in unsorted_rows
    )

    before_df = warehouse.read(FACT)
    with warehouse.update() as txn:
        txn.replace_partitions(
            FACT, _make_facts(spark, ("01", 7, date(2023, 1, 1))), [("01", 2023)]
        )
    after_df = warehouse.read(FACT)
    assert collect_row_counts(after_df, "prefix", "year", "series_id") == Counter(
        [("01", 2023, 7), ("01", 2022, 1), ("a/b", None, 1)]
    )
    assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 2
    assert before_df.count() == 11
    assert warehouse.superseded_folders(FACT) == [str(path.parent)]

    # Corrupt the file to verify partition pruning: reading another partition must not open it.
    path.write_bytes(b"not Parquet")
    assert collect_row_counts(
        before_df.filter("prefix = '01' AND year = 2022"), "series_id"
    ) == Counter([(1,)])


def test_scratch_tables_are_written_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    with files.materialized(spark.range(3)) as df:
        path = Path(df.inputFiles()[0].removeprefix("file:"))
        assert path.is_relative_to(checkpoint_dir)
        assert df.count() == 3
    assert not path.parent.exists()
    assert Path(checkpoint_dir).exists()


def test_nested_scratch_scope_retains_only_last_table(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    with files.scratch_scope():
        with files.scratch_scope(keep_last=True):
            odd_ids_df = files.materialize(
                files.materialize(spark.range(6)).filter("id % 2 = 1")
            )
        with pytest.raises(ZeroDivisionError), files.scratch_scope(keep_last=True):
            files.materialize(odd_ids_df)
            raise ZeroDivisionError
        assert (
            odd_ids_df.count() == 3
            and len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
        )
    assert set(checkpoint_dir.iterdir()) == initial_paths
