"""Shuffle volume tests for small updates to a long history, with broadcast joins disabled."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from seriesmart import schemas
from seriesmart.models import neighbours
from seriesmart.operators import facts
from seriesmart.operators import queries as steps
from seriesmart.operators.keys import fill_missing_keys
from seriesmart.operators.observations import newest_values
from seriesmart.operators.series_years import SeriesYears
from seriesmart.plans import adoption, queries, refresh, replay, retraction
from seriesmart.sources import snapshot
from seriesmart.streaming import sinks
from tests.support import (
    frame,
    make_timestamp,
    month,
    make_observations,
    collect_row_counts,
    measure_shuffle,
    write_snapshot,
)

N_SERIES, N_MONTHS = 200, 120
N_FACTS = N_SERIES * N_MONTHS
LAST = month(N_MONTHS - 1)
CODES = [f"AA{i:03}" for i in range(N_SERIES)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a snapshot where all facts are 1 and both observations and wide responses revise the last month to 2."""
    fact_rows = [
        (
            series_id * N_MONTHS + n,
            "AA",
            code,
            month(n),
            1.0,
            series_id,
            1,
            1,
            1,
            n,
            make_timestamp(1),
        )
        for series_id, code in enumerate(CODES)
        for n in range(N_MONTHS)
    ]
    tables = {
        "stored_facts": fact_rows,
        "stored_series": [
            {"series_id": n, "series_code": code, "prefix": "AA"}
            for n, code in enumerate(CODES)
        ],
        "observations": [
            (n, 1, "AA", code, LAST, 2.0, make_timestamp(2))
            for n, code in enumerate(CODES)
        ],
        "wide_responses": [
            (
                1,
                1,
                "AA",
                make_timestamp(2),
                CODES,
                [{"date": LAST, "cells": [2.0] * N_SERIES}],
            )
        ],
    }
    return write_snapshot(str(tmp_path_factory.mktemp("history")), tables)


def _is_revised_once(df):
    return collect_row_counts(df, "data") == Counter(
        {(1.0,): N_FACTS - N_SERIES, (2.0,): N_SERIES}
    )


def test_initial_load_shuffles_unchanged_facts_only_for_partitioning(
    spread_spark, folder
):
    shuffle = measure_shuffle(
        spread_spark, lambda: queries.refresh_warehouse(spread_spark, folder)
    )
    assert _is_revised_once(shuffle.result)
    assert shuffle.n_rows < 1.6 * N_FACTS


def test_skewed_years_and_saturated_filter_do_not_affect_results(
    spread_spark, folder, monkeypatch
):
    monkeypatch.setattr("seriesmart.operators.joins.MAX_FILTER_WORDS", 2)
    monkeypatch.setattr("seriesmart.operators.series_years.CROWDED_ROWS", 3)
    hot_key_rows = [(1, CODES[0], LAST, float(value)) for value in range(10, 20)]
    staged_df = make_observations(
        spread_spark, *((2, code, LAST, 2.0) for code in CODES), *hot_key_rows
    )
    warehouse = snapshot.create_snapshot_warehouse(spread_spark, folder)
    refresh.refresh_warehouse(warehouse, staged_df, snapshot.SNAPSHOT_RUN)
    assert _is_revised_once(warehouse.read(schemas.FACT))


def test_resumed_load_shuffles_no_more_than_uninterrupted_load(spread_spark, folder):
    shuffle = measure_shuffle(
        spread_spark, lambda: queries.resume_refresh(spread_spark, folder)
    )
    assert _is_revised_once(shuffle.result.filter("table_name = 'fact'"))
    assert shuffle.n_rows < 1.6 * N_FACTS


@pytest.mark.parametrize("inherited", [False, True])
def test_upsert_shuffles_only_changed_years(spread_spark, folder, inherited):
    stored_df = snapshot.read_table(spread_spark, folder, "stored_facts")
    changes_df = stored_df.filter(f"date = '{LAST}'").selectExpr(
        "* EXCEPT (data)", "2D AS data", "'revised' AS outcome"
    )
    shuffle = measure_shuffle(
        spread_spark,
        lambda: _is_revised_once(facts.upsert_fact(stored_df, changes_df, inherited)),
    )
    assert shuffle.result
    assert shuffle.n_rows < N_FACTS / 4


@pytest.mark.parametrize(
    ("step", "n_kept"),
    [
        (steps.upsert_fact, N_FACTS - N_SERIES),
        (steps.detect_revisions, 0),
        (steps.archive_revisions, 0),
    ],
)
def test_single_step_compares_only_observed_years(spread_spark, folder, step, n_kept):
    shuffle = measure_shuffle(
        spread_spark,
        lambda: collect_row_counts(
            step(spread_spark, folder).selectExpr(f"date = '{LAST}'")
        ),
    )
    assert shuffle.result == Counter({(True,): N_SERIES, (False,): n_kept})
    assert shuffle.n_rows < N_FACTS / 2


def _make_restatements(spark):
    """Build three runs that each restate the full history. Only run 2 sets the last month's value to 2."""
    keys = [
        (run_id, code, month(n))
        for run_id in (1, 2, 3)
        for code in CODES
        for n in range(N_MONTHS)
    ]
    return make_observations(
        spark,
        *(
            (run_id, code, day, 1.0 + (run_id == 2 and day == LAST))
            for run_id, code, day in keys
        ),
    )


def test_load_does_not_shuffle_superseded_rows(spread_spark, folder):
    warehouse = snapshot.create_snapshot_warehouse(spread_spark, folder)
    staged_df = _make_restatements(spread_spark)
    shuffle = measure_shuffle(
        spread_spark,
        lambda: refresh.begin_load(warehouse, staged_df, snapshot.SNAPSHOT_RUN),
    )
    assert warehouse.read(schemas.FACT_CHANGES).isEmpty()
    assert shuffle.n_rows < 3.5 * N_FACTS


def test_deduplication_keeps_rows_not_superseded_by_later_runs(spark):
    restated_rows = [
        (run_id, "AA", month(n), float(run_id))
        for run_id in range(9, 2, -1)
        for n in range(10)
    ]
    unique_rows = [
        (2, "AA", month(10), 2.0),
        (None, "AA", month(11), 0.0),
        (1, "AA", month(0).replace(day=15), 1.0),
    ]
    rows = [
        *restated_rows,
        *unique_rows,
        (9, "AA", month(1), None),
        (10, "AA", month(2).replace(day=2), 10.0),
    ]
    schema = "obs_id bigint, prefix string, run_id bigint, series string, date date, data double"
    staged_df = frame(spark, schema, [(n, "AA", *row) for n, row in enumerate(rows)])
    series_years = SeriesYears.of(staged_df)
    expected_df = newest_values(staged_df)
    assert series_years.is_restated
    assert collect_row_counts(
        series_years.newest(staged_df), *expected_df.columns
    ) == collect_row_counts(expected_df)


def test_replay_shuffles_observations_once(spread_spark, folder):
    warehouse = snapshot.create_snapshot_warehouse(spread_spark, folder)
    staged_df = _make_restatements(spread_spark)
    shuffle = measure_shuffle(
        spread_spark, lambda: replay.replay_runs(warehouse, staged_df)
    )
    assert collect_row_counts(warehouse.read(schemas.ARCHIVE), "run_id", "data") == {
        (2, 1.0): N_SERIES,
        (3, 2.0): N_SERIES,
    }
    assert shuffle.n_rows < 7 * N_FACTS


def test_key_lookup_shuffles_only_requested_series(spread_spark):
    id_exprs = [
        "id AS series_id",
        "id + 1 AS area_id",
        "id + 2 AS sector_id",
        "id + 3 AS measure_id",
    ]
    keys_df = spread_spark.range(10_000).selectExpr(
        "concat('AA', id) AS series_code", *id_exprs
    )
    facts_df = frame(
        spread_spark,
        schemas.STORED_FACTS,
        [{"series": "AA10"}, {"series_id": 20}, {"series": "BB"}],
    )
    dates_df = frame(spread_spark, schemas.DIM_DATE)
    shuffle = measure_shuffle(
        spread_spark,
        lambda: collect_row_counts(
            fill_missing_keys(facts_df, keys_df, dates_df), *schemas.DIMENSION_KEYS
        ),
    )
    assert shuffle.result == {
        (10, 11, 12, 13, None): 1,
        (20, 21, 22, 23, None): 1,
        (None,) * 5: 1,
    }
    assert shuffle.n_rows < 200


def test_replay_compresses_large_tables_with_zstd(spark, folder):
    warehouse = snapshot.create_snapshot_warehouse(spark, folder)
    replay.replay_runs(warehouse, snapshot.read_table(spark, folder, "observations"))
    assert _is_revised_once(warehouse.read(schemas.FACT))
    for table in (schemas.FACT, schemas.FACT_CHANGES, schemas.ARCHIVE):
        footers = [
            pq.read_metadata(path) for path in warehouse.read(table).inputFiles()
        ]
        assert {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        } == {"ZSTD"}


def test_retraction_shuffles_only_rows_changed_by_run(spread_spark, folder):
    warehouse = snapshot.create_snapshot_warehouse(spread_spark, folder)
    retraction.enable_journal(warehouse)
    replay.replay_runs(warehouse, _make_restatements(spread_spark))
    shuffle = measure_shuffle(
        spread_spark, lambda: retraction.retract_run(warehouse, 2)
    )
    assert warehouse.read(schemas.ARCHIVE).isEmpty()
    assert shuffle.n_rows < N_FACTS / 2


def test_migration_shuffles_facts_only_for_prefixes_and_partitioning(
    spread_spark, folder
):
    legacy_tables = {
        table.name: snapshot.read_table(spread_spark, folder, name)
        for table, name in snapshot.SNAPSHOT_NAME_BY_TABLE.items()
    }
    warehouse = snapshot.create_empty_warehouse(spread_spark)
    shuffle = measure_shuffle(
        spread_spark, lambda: adoption.migrate_sql_warehouse(warehouse, legacy_tables)
    )
    assert collect_row_counts(
        warehouse.read(schemas.FACT), *schemas.FACT_COLUMNS
    ) == collect_row_counts(legacy_tables["fact"])
    assert shuffle.n_rows < 2.5 * N_FACTS


def test_revision_log_shuffles_earlier_vintages_once(spread_spark):
    warehouse = snapshot.create_empty_warehouse(spread_spark)

    def log_runs(run_ids):
        with warehouse.update() as update:
            rows = [
                (run_id, code, month(n), float(run_id))
                for run_id in run_ids
                for code in CODES
                for n in range(12)
            ]
            sinks.log_revisions(update, make_observations(spread_spark, *rows))

    log_runs(range(1, 11))
    shuffle = measure_shuffle(spread_spark, lambda: log_runs([11]))
    assert collect_row_counts(sinks.revision_log(warehouse), "run_id") == {
        (run_id,): 12 * N_SERIES for run_id in range(2, 12)
    }
    assert shuffle.n_rows < 2 * 10 * 12 * N_SERIES


def test_neighbour_search_excludes_vectors_from_path_sort(spread_spark):
    vectors = np.random.default_rng(1).normal(size=(200, 1000))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors_df = frame(
        spread_spark,
        "series string, vector array<double>",
        [(str(n), v) for n, v in enumerate(vectors)],
    )
    shuffle = measure_shuffle(
        spread_spark,
        lambda: neighbours.nearest_neighbours(vectors_df, 2, 2.0, 0.9, 50).count(),
    )
    assert shuffle.result == 400
    # With four trees across two searches, the vectors are shuffled once per tree and once per search.
    assert shuffle.n_bytes < 6.5 * vectors.nbytes
