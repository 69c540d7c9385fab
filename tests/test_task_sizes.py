"""Check that cell-based reports scale their task count with fact volume, regardless of session shuffle partitions."""

from itertools import product

import pytest

from seriesmart.operators import joins, views
from seriesmart.quality import queries as quality
from seriesmart.quality.consistency import MeasureIdentity
from seriesmart.regional import queries as regional
from seriesmart.regional import spread, totals
from seriesmart.sources import snapshot
from tests.support import (
    make_timestamp,
    month,
    collect_row_counts,
    measure_shuffle,
    write_snapshot,
)

N_AREAS = 200
N_MONTHS = 12
SECTORS = ("000000", "100000")
N_FACTS = N_AREAS * N_MONTHS * len(SECTORS)
ROWS_PER_TASK = N_FACTS // 16


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    series_defaults = {"prefix": "QW", "seasonal_code": "R", "measure_code": "04"}
    series_rows = [
        {
            "series_id": series_id,
            "series_code": str(series_id),
            "area_code": str(area),
            "sector_code": sector,
            **series_defaults,
        }
        for series_id, (area, sector) in enumerate(product(range(N_AREAS), SECTORS))
    ]
    area_defaults = {
        "prefix": "QW",
        "area_type_code": 2,
        "state": "NO",
        "area_fips_id": "1",
    }
    tables = {
        "stored_series": series_rows,
        "stored_areas": [
            {"area_id": area, "area_code": str(area), **area_defaults}
            for area in range(N_AREAS)
        ],
        "stored_sectors": [
            (sector_id, code, None, "QW") for sector_id, code in enumerate(SECTORS)
        ],
        "stored_facts": [
            (
                series_id * N_MONTHS + n,
                "QW",
                str(series_id),
                month(n),
                series_id + 1.0,
                series_id,
                1,
                1,
                1,
                n,
                make_timestamp(1),
            )
            for series_id, n in product(range(len(series_rows)), range(N_MONTHS))
        ],
    }
    return write_snapshot(str(tmp_path_factory.mktemp("areas")), tables)


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Lower ROWS_PER_TASK and return a session whose two shuffle partitions would each hold half the facts."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


def _rows_per_task(spark, query, snapshot_dir):
    return measure_shuffle(
        spark, lambda: query(spark, snapshot_dir).toArrow()
    ).rows_per_task


def test_area_percentiles_limit_rows_per_task(small_tasks, folder):
    assert (
        _rows_per_task(small_tasks, regional.approx_area_percentiles, folder)
        <= 2 * ROWS_PER_TASK
    )


def test_facts_are_deduplicated_before_shuffle(spark, folder):
    duplicates_df = spark.range(100_000).selectExpr(
        "id fact_id", "0L series_id", "date('2020-01-01') date", "double(id) data"
    )
    series_df = snapshot.read_table(spark, folder, "stored_series")
    measurement = measure_shuffle(
        spark, lambda: collect_row_counts(views.cells(duplicates_df, series_df), "data")
    )
    assert measurement.result == {(99_999.0,): 1}
    assert measurement.n_rows < 100


def test_location_quotients_limit_rows_per_task(small_tasks, folder):
    assert (
        _rows_per_task(small_tasks, regional.location_quotients, folder)
        <= 2 * ROWS_PER_TASK
    )


def test_only_top_n_candidates_are_ranked(small_tasks, folder):
    assert (
        spread._get_top_n_candidates(
            snapshot.read_stored_cells(small_tasks, folder), 10
        ).count()
        < N_FACTS / 8
    )
    top_areas = collect_row_counts(
        regional.area_rankings(small_tasks, folder), "rank_no", "area_code"
    )
    assert top_areas == {
        (rank, str(N_AREAS - rank)): N_MONTHS * len(SECTORS) for rank in range(1, 11)
    }


def test_diffusion_index_limits_rows_per_task(small_tasks, folder):
    assert (
        _rows_per_task(small_tasks, regional.diffusion_index, folder)
        <= 2 * ROWS_PER_TASK
    )


def test_series_dimension_above_task_row_limit_is_not_broadcast(
    small_tasks, folder, capsys
):
    index_df = regional.diffusion_index(small_tasks, folder)
    assert collect_row_counts(index_df, "span_months", "n_flat", "diffusion") == {
        (1, N_AREAS, 50.0): 22,
        (3, N_AREAS, 50.0): 18,
    }
    index_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_chained_index_limits_rows_per_task(small_tasks, folder):
    assert (
        _rows_per_task(small_tasks, regional.chained_state_index, folder)
        <= 2 * ROWS_PER_TASK
    )


def test_chained_index_limits_rows_per_task_without_broadcast(small_tasks, folder):
    small_tasks.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    columns = ("state", "n_matched", "chain_index")
    measurement = measure_shuffle(
        small_tasks,
        lambda: collect_row_counts(
            regional.chained_state_index(small_tasks, folder), *columns
        ),
    )
    assert measurement.result == {("NO", N_AREAS, 100.0): (N_MONTHS - 1) * len(SECTORS)}
    assert measurement.rows_per_task <= 2 * ROWS_PER_TASK


def test_sector_totals_check_limits_rows_per_task(small_tasks, folder):
    assert (
        _rows_per_task(small_tasks, quality.check_sector_totals, folder)
        <= 2 * ROWS_PER_TASK
    )


def test_state_rollup_limits_rows_per_task(small_tasks, folder):
    assert (
        _rows_per_task(small_tasks, regional.state_rollup, folder) <= 4 * ROWS_PER_TASK
    )


def test_state_rollup_limits_rows_per_task_without_broadcast(small_tasks, folder):
    small_tasks.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    columns = ("level_name", "state", "area_type_code", "n_areas")
    measurement = measure_shuffle(
        small_tasks,
        lambda: collect_row_counts(
            regional.state_rollup(small_tasks, folder), *columns
        ),
    )
    levels = [("state_type", "NO", 2), ("state", "NO", None), ("total", None, None)]
    assert measurement.result == {
        (*level, N_AREAS): N_MONTHS * len(SECTORS) for level in levels
    }
    assert measurement.rows_per_task <= 4 * ROWS_PER_TASK


def test_measure_identity_check_limits_rows_per_task(small_tasks, folder, monkeypatch):
    monkeypatch.setattr(
        quality,
        "IDENTITIES",
        [MeasureIdentity("same", "QW", "04", {"posts": "04"}, "{posts}", 0.0)],
    )
    assert (
        _rows_per_task(small_tasks, quality.check_measure_identities, folder)
        <= 2 * ROWS_PER_TASK
    )


def test_place_panel_limits_rows_per_task(small_tasks, folder):
    assert (
        _rows_per_task(small_tasks, regional.place_panel, folder) <= 2 * ROWS_PER_TASK
    )


def test_place_panel_limits_rows_per_task_with_many_places(
    small_tasks, folder, monkeypatch
):
    areas_df = snapshot.read_table(small_tasks, folder, "stored_areas")
    monkeypatch.setattr(
        regional,
        "_areas",
        lambda *_: areas_df.withColumn("area_fips_id", areas_df.area_code),
    )
    columns = ("area_fips_id", "filled_posts")
    measurement = measure_shuffle(
        small_tasks,
        lambda: collect_row_counts(regional.place_panel(small_tasks, folder), *columns),
    )
    assert measurement.result == {
        (str(area), area * len(SECTORS) + 1.0): N_MONTHS for area in range(N_AREAS)
    }
    assert measurement.rows_per_task <= 2 * ROWS_PER_TASK


def test_skewed_place_is_aggregated_before_shuffle(spark, folder, monkeypatch):
    monkeypatch.setattr(totals, "CROWDED_ROWS", N_AREAS - 1)
    assert (
        totals.get_panel_partition_key(
            snapshot.read_table(spark, folder, "stored_areas"), 1
        )
        == views.SERIES_CODE_COLUMNS
    )
    assert collect_row_counts(
        regional.place_panel(spark, folder), "area_fips_id", "filled_posts"
    ) == {("1", 1.0): N_MONTHS}


def test_fact_key_audit_limits_rows_per_task(small_tasks, folder):
    small_tasks.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert (
        _rows_per_task(small_tasks, quality.audit_fact_keys, folder)
        <= 4 * ROWS_PER_TASK
    )
