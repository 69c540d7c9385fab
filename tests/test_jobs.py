"""Multi-run job tests covering incremental writes, quarantined records and restart recovery."""

from collections import Counter
from dataclasses import dataclass, field
from datetime import date
from math import nan
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from seriesmart import cli, schemas
from seriesmart.plans import backfill, dimensions, extract, load, refresh, replay, retry
from seriesmart.plans.isolation import BisectingSource
from seriesmart.runs import Run, YearRange
from seriesmart.schemas import ARCHIVE, DIMENSION_KEYS, FACT
from seriesmart.session import run_concurrently
from seriesmart.sources.code_lists import MissingListsError, read_code_lists
from seriesmart.sources.fetching import TableSource
from seriesmart.sources.warehouse import Warehouse
from seriesmart.sources.wide import as_frames
from tests.support import (
    LIST_FILES,
    make_arrow_table,
    frame,
    make_timestamp,
    make_observations,
    collect_row_counts,
    write_lists,
)

NORTH = "AAU0103"
SOUTH = "AAU0203"
FARMS = "BBU0110003"
OLD = date(2005, 1, 1)
LAST_YEAR = date(2023, 6, 1)
THIS_YEAR = date(2024, 2, 1)


def _make_run(run_id):
    return Run(run_id, make_timestamp(run_id))


def _get_input_files(warehouse, table):
    return set(warehouse.read(table).inputFiles())


@pytest.fixture
def lists_folder(tmp_path):
    return write_lists(tmp_path / "lists", LIST_FILES)


@dataclass
class SpySource:
    """Source wrapper that records each call's start year, or raises ConnectionError if it equals `fails_at`."""

    inner: TableSource
    fails_at: int | None = None
    asked: list[int] = field(default_factory=list)

    def answer(self, requests, run, years, folder=None):
        if years.start == self.fails_at:
            raise ConnectionError("the cluster went away")
        self.asked.append(years.start)
        return self.inner.answer(requests, run, years)


def test_build_dimensions_inserts_only_new_rows(warehouse, lists_folder):
    dimensions.build_dimensions(warehouse, lists_folder)
    assert collect_row_counts(warehouse.read(schemas.DIM_SECTOR)) == Counter(
        [
            (1, "none", "default no sector", "AA"),
            (2, "000", "All", "BB"),
            (3, "100", "Farms", "BB"),
        ]
    )
    unchanged_tables = (schemas.DIM_SERIES, schemas.DIM_AREA, schemas.DIM_SECTOR)
    files_before = [_get_input_files(warehouse, table) for table in unchanged_tables]

    write_lists(
        Path(lists_folder),
        {"BB/measure_codes.csv": "measure_code,measure_text\n03,Hourly pay"},
    )
    dimensions.build_dimensions(warehouse, lists_folder)
    assert [
        _get_input_files(warehouse, table) for table in unchanged_tables
    ] == files_before
    assert collect_row_counts(
        warehouse.read(schemas.DIM_MEASURE), "measure_id", "measure_text"
    ) == Counter([(1, "Rate"), (2, "Pay"), (3, "Hourly pay")])


def test_invalid_arguments_fail_before_any_write(warehouse, lists_folder):
    with pytest.raises(ValueError, match="start year"):
        load.load_dataset(
            warehouse, lists_folder, None, _make_run(1), "AA", start_year=1980
        )
    with pytest.raises(MissingListsError):
        load.load_dataset(warehouse, lists_folder, None, _make_run(1), ["AA", "ZZ"])
    assert not Path(warehouse.root).exists()


def test_load_is_idempotent_and_rewrites_only_affected_partitions(
    spark, warehouse, lists_folder
):
    run1_rows = [
        (1, NORTH, LAST_YEAR, 1.0),
        (1, NORTH, THIS_YEAR, 2.0),
        (1, FARMS, THIS_YEAR, 3.0),
        (1, NORTH, OLD, 4.0),
    ]
    load.bootstrap_warehouse(
        warehouse,
        lists_folder,
        TableSource(make_observations(spark, *run1_rows)),
        _make_run(1),
    )
    files_before = _get_input_files(warehouse, FACT)

    run2_rows = [
        (2, NORTH, THIS_YEAR, 2.5),
        (2, SOUTH, THIS_YEAR, 5.0),
        (2, FARMS, THIS_YEAR, 9.0),
    ]
    source = SpySource(TableSource(make_observations(spark, *run1_rows, *run2_rows)))
    for _ in range(2):
        load.load_dataset(warehouse, lists_folder, source, _make_run(2), "AA")

    assert source.asked == [2023]
    assert collect_row_counts(
        warehouse.read(FACT),
        "fact_id",
        "series",
        "data",
        *DIMENSION_KEYS,
        "retrieval_date",
    ) == Counter(
        [
            (1, NORTH, 1.0, 1, 1, 1, 1, 1, make_timestamp(1)),
            (2, NORTH, 2.5, 1, 1, 1, 1, 2, make_timestamp(1)),
            (3, FARMS, 3.0, 4, 3, 3, 2, 2, make_timestamp(1)),
            (4, SOUTH, 5.0, 2, 2, 1, 1, 2, make_timestamp(2)),
        ]
    )
    assert collect_row_counts(
        warehouse.read(ARCHIVE),
        "archive_id",
        "series_id",
        "data",
        "retrieval_date",
        "archivedate",
    ) == (Counter([(1, 1, 2.0, make_timestamp(1), make_timestamp(2))]))
    assert collect_row_counts(warehouse.read(schemas.STAGING), "prefix") == Counter(
        {("AA",): 3}
    )
    (rewritten_file,) = files_before - _get_input_files(warehouse, FACT)
    assert "prefix=AA/year=2024" in rewritten_file


def test_two_datasets_load_in_same_run_and_clean_up_checkpoints(
    spark, warehouse, lists_folder
):
    source = SpySource(
        TableSource(
            make_observations(
                spark, (1, NORTH, THIS_YEAR, 1.0), (1, FARMS, THIS_YEAR, 2.0)
            )
        )
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    entries_before = set(checkpoint_dir.iterdir())
    for prefix in ("AA", "BB", "AA"):
        load.load_dataset(warehouse, lists_folder, source, _make_run(1), prefix)
    assert (
        collect_row_counts(warehouse.read(FACT), "series")
        == Counter([(NORTH,), (FARMS,)])
        and len(source.asked) == 2
    )
    assert set(checkpoint_dir.iterdir()) == entries_before


def test_small_load_prunes_other_year_partitions(spark, warehouse):
    refresh.refresh_warehouse(
        warehouse,
        make_observations(spark, (1, NORTH, OLD, 1.0), (1, NORTH, THIS_YEAR, 2.0)),
        _make_run(1),
    )
    (other_year_file,) = (
        path for path in _get_input_files(warehouse, FACT) if "year=2005" in path
    )
    # Corrupt the file so any read fails. Its fact has null keys, but there are no new dimension rows to resolve them.
    Path(other_year_file.removeprefix("file:")).write_bytes(b"not Parquet")
    refresh.refresh_warehouse(
        warehouse, make_observations(spark, (2, NORTH, THIS_YEAR, 3.0)), _make_run(2)
    )
    assert collect_row_counts(
        warehouse.read(FACT).filter("year = 2024"), "data"
    ) == Counter([(3.0,)])


def test_wide_load_keeps_last_duplicate_even_if_value_is_missing(spark, warehouse):
    wide_df = frame(spark, "date string, `A.1` int, B double", [("2005-01-01", 1, 2.0)])
    load.load_wide_frames(warehouse, as_frames(wide_df, "AA"), _make_run(1))
    rows = [
        {"date": OLD, "cells": [7.0, 7.0, 7.0]},
        {"date": OLD, "cells": [8.0, nan, 3.0]},
        {"cells": [9.0]},
    ]
    responses_df = frame(
        spark,
        schemas.WIDE_RESPONSES,
        [(1, 1, "AA", make_timestamp(1), ["A.1", "B", "A.1"], rows)],
    )
    for _ in range(2):
        load.load_wide_frames(warehouse, responses_df, _make_run(2))
    assert collect_row_counts(
        warehouse.read(FACT), "fact_id", "series", "data"
    ) == Counter([(1, "A.1", 3.0), (2, "B", None)])
    assert collect_row_counts(warehouse.read(ARCHIVE), "series", "data") == Counter(
        [("A.1", 1.0)]
    )
    assert (
        warehouse.read(schemas.STAGING).count(),
        warehouse.read(schemas.REJECTED_CELLS).count(),
    ) == (6, 3)


def test_new_facts_are_appended_without_rewriting_partition(
    spark, warehouse, lists_folder
):
    dimensions.build_dimensions(warehouse, lists_folder)
    full_year_rows = [
        (1, NORTH, OLD.replace(month=month), 1.0) for month in range(1, 13)
    ]
    refresh.refresh_warehouse(
        warehouse, make_observations(spark, *full_year_rows), _make_run(1)
    )
    files_before = _get_input_files(warehouse, FACT)
    refresh.refresh_warehouse(
        warehouse,
        make_observations(spark, (2, SOUTH, OLD, 2.0), (2, NORTH, OLD, 1.0)),
        _make_run(2),
    )
    assert files_before < _get_input_files(warehouse, FACT)

    refresh.refresh_warehouse(
        warehouse, make_observations(spark, (3, SOUTH, OLD, 3.0)), _make_run(3)
    )
    assert len(_get_input_files(warehouse, FACT)) == 1
    assert collect_row_counts(warehouse.read(FACT), "series", "data") == Counter(
        {(NORTH, 1.0): 12, (SOUTH, 3.0): 1}
    )


def test_refresh_resumes_interrupted_load_and_backfills_dimension_keys(
    spark, warehouse, lists_folder
):
    invalid_rows = [(1, None, OLD, 7.0), (1, NORTH, None, 8.0)]
    refresh.refresh_warehouse(
        warehouse,
        make_observations(spark, (1, NORTH, OLD, 1.0), *invalid_rows),
        _make_run(1),
    )
    refresh.begin_load(
        warehouse,
        make_observations(spark, (2, NORTH, OLD, None)),
        _make_run(2),
        null_safe=True,
    )

    restarted = Warehouse(spark, warehouse.root)
    assert collect_row_counts(restarted.read(FACT), "data", "series_id") == Counter(
        [(1.0, None)]
    )
    dimensions.build_dimensions(restarted, lists_folder)
    refresh.refresh_warehouse(
        restarted, make_observations(spark, (3, FARMS, THIS_YEAR, 3.0)), _make_run(3)
    )

    assert collect_row_counts(
        restarted.read(FACT), "fact_id", "data", "series_id"
    ) == Counter([(1, None, 1), (2, 3.0, 4)])
    assert collect_row_counts(
        restarted.read(ARCHIVE), "data", "change_type", "run_id"
    ) == Counter([(1.0, "withdrawn", 2)])
    assert collect_row_counts(
        restarted.read(schemas.REJECTED_ROWS), "row_id", "data"
    ) == Counter([(2, 7.0), (3, 8.0)])


def test_replay_matches_sequential_loads(spark, tmp_path):
    staged_df = make_observations(
        spark,
        *((1, series, THIS_YEAR, 1.0) for series in ("AA back", "AA gap", "AA still")),
        (2, "AA back", THIS_YEAR, 2.0),
        (2, "AA gap", THIS_YEAR, None),
        (2, "BB early", THIS_YEAR, 1.0),
        (3, "AA back", THIS_YEAR, 1.0),
        (3, "AA gap", THIS_YEAR, 3.0),
        (3, "AA late", THIS_YEAR, 1.0),
        (3, "BB early", THIS_YEAR, 2.0),
        (2, "AA back", THIS_YEAR, 2.5),
    )
    sequential, replayed = (
        Warehouse(spark, str(tmp_path / name)) for name in ("in_turn", "replayed")
    )

    def load_sequentially():
        for run_id in (1, 2, 3):
            refresh.refresh_warehouse(
                sequential, staged_df.filter(f"run_id = {run_id}"), _make_run(run_id)
            )

    def replay_overlapping_runs():
        for last_run_id in (1, 3, 3):
            replay.replay_runs(replayed, staged_df.filter(f"run_id <= {last_run_id}"))

    run_concurrently(spark, load_sequentially, replay_overlapping_runs)
    assert sequential.read(ARCHIVE).count() == 3
    for table in (FACT, ARCHIVE):
        assert collect_row_counts(replayed.read(table)) == collect_row_counts(
            sequential.read(table)
        )


def test_replay_rejects_out_of_order_runs(spark, warehouse):
    staged_df = make_observations(
        spark, *((run_id, NORTH, OLD, float(run_id)) for run_id in (1, 2, 3))
    )
    replay.replay_runs(warehouse, staged_df.filter("run_id <> 2"))
    for late_df in (staged_df, staged_df.filter("run_id = 2")):
        with pytest.raises(ValueError, match=r"runs \[2\] are older than run 3"):
            replay.replay_runs(warehouse, late_df)
    assert collect_row_counts(warehouse.read(FACT), "data") == Counter([(3.0,)])


def test_resumed_backfill_fetches_only_incomplete_windows(
    spark, warehouse, lists_folder
):
    code_lists = read_code_lists(spark, lists_folder)
    source = TableSource(
        make_observations(
            spark, (1, NORTH, OLD, 1.0), (1, NORTH, THIS_YEAR, 2.0), (1, "XX", OLD, 3.0)
        )
    )
    failing_source = SpySource(source, fails_at=2012)
    healthy_source = SpySource(source)
    with pytest.raises(ConnectionError):
        backfill.backfill_history(warehouse, code_lists, failing_source, _make_run(1))
    backfill.backfill_history(
        Warehouse(spark, warehouse.root), code_lists, healthy_source, _make_run(1)
    )

    assert (failing_source.asked, healthy_source.asked) == ([1990, 2001], [2012, 2023])
    assert collect_row_counts(warehouse.read(FACT), "series_id", "data") == Counter(
        [(1, 1.0), (1, 2.0)]
    )


def test_dead_letter_stays_unresolved_until_retry_succeeds(
    spark, warehouse, lists_folder
):
    observations_df = make_observations(
        spark, (1, NORTH, THIS_YEAR, 1.0), (1, FARMS, THIS_YEAR, 2.0)
    )
    failing_source = TableSource(observations_df, refuses="10003$")
    staged_df = extract.extract_to_staging(
        warehouse, read_code_lists(spark, lists_folder), failing_source, _make_run(1)
    )
    assert collect_row_counts(staged_df, "series") == Counter([(NORTH,)])

    retry.retry_failed_series(warehouse, failing_source, _make_run(2))
    assert collect_row_counts(
        retry.get_unresolved_dead_letters(warehouse), "series", "run_id", "start_year"
    ) == Counter([("BBU0100003", 2, 2023), (FARMS, 2, 2023)])

    retry.retry_failed_series(warehouse, failing_source, _make_run(3), batch_size=1)
    assert collect_row_counts(
        retry.get_unresolved_dead_letters(warehouse), "series"
    ) == Counter([(FARMS,)])

    retry.retry_failed_series(warehouse, TableSource(observations_df), _make_run(4))
    assert retry.get_unresolved_dead_letters(warehouse).isEmpty()
    assert collect_row_counts(
        warehouse.read(schemas.STAGING), "series", "data"
    ) == Counter([(FARMS, 2.0)])
    assert warehouse.read(schemas.DEAD_LETTERS).count() == 5


def test_successful_extract_resolves_dead_letters_within_its_year_range(
    spark, warehouse, lists_folder
):
    code_lists = read_code_lists(spark, lists_folder)
    observations_df = make_observations(
        spark, (1, NORTH, LAST_YEAR, 1.0), (1, FARMS, LAST_YEAR, 2.0)
    )
    extract.extract_to_staging(
        warehouse, code_lists, TableSource(observations_df, refuses="."), _make_run(1)
    )
    extract.extract_to_staging(
        warehouse,
        code_lists,
        TableSource(observations_df),
        _make_run(2),
        YearRange(2023, 2023),
        "BB",
    )
    staged_df = extract.extract_to_staging(
        warehouse,
        code_lists,
        TableSource(observations_df),
        _make_run(3),
        prefixes=["AA"],
    )
    assert collect_row_counts(staged_df, "series") == Counter([(NORTH,)])
    assert collect_row_counts(
        extract.get_unresolved_dead_letters(warehouse), "prefix"
    ) == Counter({("BB",): 2})


def test_bisection_isolates_failing_codes_without_refetching_successful_ones(spark):
    codes = [f"AA{n}" for n in range(6)] + ["AA!", "AA7"]
    source = TableSource(
        make_observations(spark, *((1, code, LAST_YEAR, 1.0) for code in codes)),
        refuses="!",
    )
    requested_batches = []

    class RecordingSource:
        def answer(self, requests, *args):
            requested_batches.extend(row.series for row in requests.collect())
            return source.answer(requests, *args)

    requests_df = frame(
        spark,
        schemas.REQUESTS,
        [("AA", 0, codes[:3], 2023, 2024), ("AA", 1, codes[3:], 2023, 2024)],
    )
    result = BisectingSource(RecordingSource()).answer(
        requests_df, _make_run(1), YearRange(2023, 2024)
    )
    assert collect_row_counts(
        result.dead_letters, "batch_id", "series", "start_year"
    ) == Counter([(1, "AA!", 2023)])
    assert collect_row_counts(
        result.points.filter("batch_id = 1"), "point_no", "series"
    ) == Counter([(0, "AA3"), (1, "AA4"), (2, "AA5"), (4, "AA7")])
    assert sorted(
        code for batch in requested_batches if "AA!" not in batch for code in batch
    ) == sorted(set(codes) - {"AA!"})


def test_restaging_responses_quarantines_each_failure_once(spark, warehouse):
    # The access key is a dummy value.
    body = '{"series": [{"code": "A", "points": [{"date": "2024-01-01", "value": "1"}, {"date": "soon"}]}]}'
    request = (1, "AA", 0, ["A"], 2023, 2024, make_timestamp(1))
    responses_df = frame(
        spark,
        schemas.RESPONSES,
        [(1, *request, body, None), (2, *request, None, "quota for key=made-up used")],
    )
    for _ in range(2):
        extract.stage_responses(warehouse, responses_df)
    assert collect_row_counts(
        warehouse.read(schemas.RESPONSE_STAGING), "series", "data"
    ) == Counter([("A", 1.0)])
    assert collect_row_counts(warehouse.read(schemas.DEAD_LETTERS), "error") == Counter(
        [("quota for key=*** used",)]
    )
    assert collect_row_counts(
        warehouse.read(schemas.REJECTED_POINTS), "point_no", "reason"
    ) == Counter([(1, "bad_date")])


def test_cells_without_a_series_or_date_are_quarantined(spark, warehouse):
    rows = [{"date": OLD, "cells": [1.0, 2.0]}, {"cells": [3.0]}]
    responses_df = frame(
        spark,
        schemas.WIDE_RESPONSES,
        [(1, 1, "AA", make_timestamp(1), ["A", None], rows)],
    )
    assert collect_row_counts(
        extract.unpivot_wide_responses(warehouse, responses_df), "data"
    ) == Counter([(1.0,)])
    assert collect_row_counts(
        warehouse.read(schemas.REJECTED_CELLS), "data"
    ) == Counter([(2.0,), (3.0,), (None,)])


@pytest.fixture
def inherited_facts(warehouse, tmp_path):
    rows = [
        {
            "fact_id": fact_id,
            "prefix": "AA",
            "series": series,
            "date": OLD,
            "data": fact_id,
        }
        | dict.fromkeys(DIMENSION_KEYS, 99)
        for fact_id, series in ((1, NORTH), (2, NORTH), (3, None))
    ]
    pq.write_table(
        make_arrow_table(schemas.STORED_FACTS, rows), tmp_path / "facts.parquet"
    )
    with warehouse.update() as update:
        update.adopt(FACT, str(tmp_path / "facts.parquet"))


def test_cli_adopt_requires_matching_schema(warehouse, tmp_path):
    path = str(tmp_path / "sectors.parquet")
    pq.write_table(
        make_arrow_table(schemas.DIM_SECTOR, [(7, "000", "All", "BB")]), path
    )
    with pytest.raises(ValueError, match="measure_id bigint, measure_code string"):
        cli.main(["adopt", "dim_measure", path, "--warehouse", warehouse.root])
    cli.main(["adopt", "dim_sector", path, "--warehouse", warehouse.root])
    assert warehouse.last_id(schemas.DIM_SECTOR) == 7
