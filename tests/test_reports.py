"""Tests for reports on small inputs with hand-calculated expected results."""

from collections import Counter
from math import nan

import pytest

from seriesmart import schemas
from seriesmart.operators.views import SERIES_CODE_COLUMNS
from seriesmart.quality import arrivals, consistency, series
from seriesmart.regional import sectors, spread, totals
from seriesmart.revisions import analysis, history
from seriesmart.timeseries import cycles, periods
from tests.support import (
    frame,
    month,
    make_observations,
    make_points,
    collect_row_counts,
)


def _make_cells(spark, *rows):
    """Build a single-measure cells DataFrame from (area, sector, month offset, data) tuples."""
    ddl = ", ".join(
        [
            *(f"{column} string" for column in SERIES_CODE_COLUMNS),
            "date date",
            "data double",
        ]
    )
    return frame(
        spark,
        ddl,
        [
            ("AA", "U", area, sector, "01", month(n), data)
            for area, sector, n, data in rows
        ],
    )


def _make_releases(spark, *values):
    """Build observations for one (series, date) key, assigning the nth value to run n."""
    return make_observations(
        spark,
        *(
            (run_id, "AA", month(0), data)
            for run_id, data in enumerate(values, start=1)
        ),
    )


def test_monthly_change_is_null_when_previous_month_is_missing(spark):
    changes_df = periods.period_changes(
        make_points(spark, {"a": [100, 150, nan, 50]}), base_year=2020
    )
    assert collect_row_counts(changes_df, "data", "pct_1m", "index_2020") == Counter(
        [(100, None, 100), (150, 50, 150), (50, None, 50)]
    )


def test_fill_gaps_interpolates_without_extrapolating(spark):
    filled_df = periods.fill_gaps(make_points(spark, {"a": [nan, 1, nan, nan, 7, nan]}))
    assert collect_row_counts(filled_df, "date", "data", "gap_months") == Counter(
        [(month(1), 1, 0), (month(2), 3, 2), (month(3), 5, 2), (month(4), 7, 0)]
    )


def test_seasonal_adjustment_flattens_purely_seasonal_series(spark):
    annual_cycle = [80, 120] * 6
    result = cycles.seasonal_decomposition(
        make_points(
            spark, {"a": annual_cycle * 2, "too short": (annual_cycle * 2)[:-1]}
        )
    ).collect()
    assert [row.adjusted for row in result] == pytest.approx([100] * 24)


def test_level_shifts_are_distinguished_from_outliers(spark):
    baseline = [99, 100, 101] * 4
    points_df = make_points(
        spark,
        {
            "jump": baseline + [2 * value for value in baseline],
            "spike": [*baseline, 500, *baseline],
        },
    )
    assert collect_row_counts(cycles.find_level_shifts(points_df)) == Counter(
        [("jump", month(12), "up", 100, 200, 100)]
    )
    assert collect_row_counts(
        series.flag_outliers(points_df), "series", "date"
    ) == Counter([("spike", month(12))])


def test_max_drawdown_is_measured_from_latest_tied_peak(spark):
    points_df = make_points(
        spark, {"back": [10, 10, 5, 5, 10], "down": [4, 3], "rising": [1, 2]}
    )
    assert collect_row_counts(cycles.downturn_recovery(points_df)) == Counter(
        [
            ("back", month(1), 10, month(2), 5, 50, month(4), 2),
            ("down", month(0), 4, month(1), 3, 25, None, None),
        ]
    )


def test_duplicate_series_must_match_on_dates_and_values(spark):
    values = list(range(12))
    points_df = make_points(
        spark, {"b": values, "a": [-0.0, *values[1:]], "later": [nan, *values]}
    )
    assert collect_row_counts(series.find_duplicate_series(points_df)) == Counter(
        [("a", "a", 2, 12), ("b", "a", 2, 12)]
    )


def test_reverting_to_earlier_value_creates_new_version(spark):
    releases_df = _make_releases(spark, 1.0, 1.0, None, nan, 2.0, 1.0, 1.0)
    assert collect_row_counts(
        history.revision_history(releases_df),
        "version_no",
        "data",
        "from_run",
        "to_run",
        "n_runs",
    ) == Counter(
        [(1, 1.0, 1, 3, 2), (2, None, 3, 5, 2), (3, 2.0, 5, 6, 1), (4, 1.0, 6, None, 2)]
    )
    triangle_df = analysis.revision_triangle(releases_df)
    assert collect_row_counts(
        triangle_df, "n_estimates", "third_estimate", "settled_run"
    ) == Counter([(5, 2.0, 6)])


def test_missing_series_check_only_counts_runs_of_same_dataset(spark):
    runs_by_series = {
        "AA steady": (1, 2, 4, 5),
        "AA back": (1, 5),
        "AA gone": (2, 4),
        "BB other": (3,),
    }
    df = make_observations(
        spark,
        *(
            (run_id, name, month(0), 1.0)
            for name, run_ids in runs_by_series.items()
            for run_id in run_ids
        ),
    )
    assert collect_row_counts(arrivals.find_series_missing_from_runs(df)) == Counter(
        [("AA", "AA back", 2, 5, 2), ("AA", "AA gone", 5, None, 1)]
    )


def test_sector_parent_lookup_skips_missing_hierarchy_levels(spark):
    sector_rows = [
        (0, code, None, "AA") for code in ("000", "200", "211", "20", "301", None)
    ]
    parents_df = consistency.get_sector_parents(
        frame(spark, schemas.DIM_SECTOR, sector_rows)
    )
    assert collect_row_counts(parents_df, "sector_code", "parent_code") == Counter(
        [("200", "000"), ("20", "000"), ("211", "20"), ("301", "000")]
    )


def test_adding_area_does_not_shift_chained_state_index(spark):
    cells_df = _make_cells(
        spark,
        ("old", "0", 0, 10.0),
        ("old", "0", 1, 20.0),
        ("new", "0", 1, 80.0),
        ("new", "0", 2, 40.0),
    )
    area_rows = [
        {"area_id": n, "prefix": "AA", "area_code": code, "state": "NO"}
        for n, code in enumerate(["old", "new"])
    ]
    index_df = totals.chained_state_index(
        cells_df, frame(spark, schemas.DIM_AREA, area_rows)
    )
    assert collect_row_counts(index_df, "date", "chain_index") == Counter(
        [(month(1), 200), (month(2), 100)]
    )


def test_prior_year_rank_includes_areas_outside_top_n(spark):
    cells_df = _make_cells(
        spark,
        ("a", "0", 0, 5.0),
        ("b", "0", 0, 1.0),
        ("c", "0", 0, 1.0),
        ("c", "0", 12, 9.0),
    )
    ranked_df = spread.area_rankings(
        cells_df, frame(spark, schemas.DIM_AREA), whole_territory=1, top=1
    )
    assert collect_row_counts(ranked_df, "area_code", "rank_year_before") == Counter(
        [("a", None), ("c", 3)]
    )


def test_shift_share_local_effect_is_zero_when_growth_matches_sector_mix(spark):
    cells_df = _make_cells(
        spark,
        ("a", "1", 0, 100.0),
        ("a", "1", 12, 200.0),
        ("b", "2", 0, 100.0),
        ("b", "2", 12, 100.0),
    )
    assert collect_row_counts(sectors.shift_share(cells_df).drop("date")) == Counter(
        [("a", 100, 50, 50, 0), ("b", 0, 50, -50, 0)]
    )
