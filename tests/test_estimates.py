"""Test sketches against exact counts and iterative regional jobs against brute-force results."""

import random
from collections import Counter

import numpy as np

from seriesmart import schemas
from seriesmart.operators.views import SERIES_CODE_COLUMNS
from seriesmart.quality import fetching, queries
from seriesmart.regional.places import link_area_identities
from seriesmart.regional.raking import rake_sector_table
from seriesmart.regional.spread import approx_area_percentiles
from tests.support import frame, month, make_observations, collect_row_counts, run_sql


def test_load_counts_are_within_five_percent(spark, medium_dir):
    exact_sql = """
        SELECT prefix, run_id, count(*) AS n_rows, count(DISTINCT series) AS n_series,
               count(DISTINCT (series, date)) AS n_keys
        FROM observations WHERE series IS NOT NULL AND date IS NOT NULL GROUP BY ROLLUP (prefix, run_id)
    """
    sort_keys = [("prefix", "ascending"), ("run_id", "ascending")]
    expected = run_sql(exact_sql, medium_dir).sort_by(sort_keys)
    result = queries.approx_load_counts(spark, medium_dir).toArrow().sort_by(sort_keys)
    for name in ("prefix", "run_id", "n_rows"):
        assert result[name].to_pylist() == expected[name].to_pylist()
    for name in ("n_series", "n_keys"):
        np.testing.assert_allclose(result[name], expected[name], rtol=0.05)


def test_load_counts_skip_null_keys_and_count_duplicate_keys_once(spark):
    keys = [
        ("", month(0)),
        ("", month(0)),
        ("AA", month(0)),
        (None, month(1)),
        ("AA", None),
    ]
    df = make_observations(
        spark,
        *((run_id, *key, None) for run_id in (1, 2) for key in keys),
        (2, "AA", month(1), 1.0),
    )
    assert collect_row_counts(
        fetching.approx_load_counts(fetching.load_sketches(df))
    ) == Counter(
        [
            ("AA", 1, 3, 2, 2),
            ("AA", 2, 4, 2, 3),
            ("AA", None, 7, 2, 3),
            (None, None, 7, 2, 3),
        ]
    )


def test_detects_hot_series_when_cardinality_exceeds_sketch_capacity(spark):
    series_expr = """
        CASE WHEN place < 60000 THEN 'third' WHEN place < 61000 THEN 'just in' WHEN place < 61799 THEN 'just out'
             ELSE string(place) END AS series
    """
    df = (
        spark.range(200_000)
        .selectExpr("id * 7919 % 200000 AS place")
        .selectExpr("1L AS run_id", series_expr)
    )
    hot_series = {row.series: row for row in fetching.approx_hot_series(df).collect()}
    assert set(hot_series) == {"third", "just in"}
    assert (
        abs(hot_series["just in"].n_rows - 1000) <= 200
        and hot_series["third"].run_rows == 200_000
    )


def test_approx_percentiles_are_within_rank_tolerance(spark):
    code_exprs = [f"'x' AS {column}" for column in SERIES_CODE_COLUMNS]
    df = spark.range(50_001).selectExpr(
        *code_exprs,
        "if(id = 0, DATE '2020-01-01', DATE '2020-02-01') AS date",
        "double(id * 7919 % 50000) AS data",
    )
    single_area, many_areas = sorted(
        approx_area_percentiles(df).select("n_areas", "p10", "p50", "p90").collect()
    )
    assert single_area == (1, 0, 0, 0)
    np.testing.assert_allclose(many_areas, [50_000, 5_000, 25_000, 45_000], atol=100)


def test_raking_matches_iterative_proportional_fitting(spark):
    rng = np.random.default_rng(1)
    sectors = ["1", "2", "3", "4"]
    base, current = rng.uniform(1, 100, (2, 6, 4))
    base[0, 0] *= 1000
    current[1, 2] *= 1000
    rows = [
        (str(area), sector, day, table[area, sector_idx])
        for day, table in ((month(0), base), (month(12), current))
        for area in range(6)
        for sector_idx, sector in enumerate(sectors)
    ] + [("incomplete", "1", day, 5.0) for day in (month(0), month(12))]
    cells = frame(
        spark, "area_code string, sector_code string, date date, data double", rows
    )
    result = sorted(rake_sector_table(cells, sectors).collect())

    scaled = base.copy()
    for _ in range(20_000):
        scaled *= current.sum(axis=0) / scaled.sum(axis=0)
        scaled *= (current.sum(axis=1) / scaled.sum(axis=1))[:, None]
    np.testing.assert_allclose(
        [row.estimate for row in result], scaled.ravel(), rtol=1e-7
    )
    np.testing.assert_array_equal([row.data for row in result], current.ravel())


def test_links_areas_across_long_chains_and_skewed_keys(spark):
    # The area code and FIPS ID change alternately, so each row links to the next.
    chain_rows = [
        ("AA", f"code {step // 2}", f"place {(step + 1) // 2}") for step in range(120)
    ]
    skewed_rows = [("BB", str(i), "crowded") for i in range(200)]
    isolated_rows = [
        ("CC", None, None),
        ("CC", None, ""),
        (None, "1", ""),
        (None, "1", None),
        ("CC", "code 0", None),
    ]
    ids = random.Random(1).sample(
        range(1000), len(chain_rows) + len(skewed_rows) + len(isolated_rows)
    )
    ids[:120] = sorted(ids[:120])
    columns = ("area_id", "prefix", "area_code", "area_fips_id")
    rows = [
        dict(zip(columns, (i, *row), strict=True))
        for i, row in zip(ids, chain_rows + skewed_rows + isolated_rows, strict=True)
    ]

    components = [ids[:120], ids[120:320], *([area_id] for area_id in ids[320:])]
    expected = Counter(
        (area_id, min(component), max(component), len(component))
        for component in components
        for area_id in component
    )
    assert (
        collect_row_counts(link_area_identities(frame(spark, schemas.DIM_AREA, rows)))
        == expected
    )
