import numpy as np
import pytest

from seriesmart.llm.embeddings import (
    ROUNDING_TOLERANCE,
    Quantised,
    near_duplicate_vectors,
)
from seriesmart.llm.tables import saved
from tests.llm.corpus import (
    collect_and_check,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import frame

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def _cosine_similarity_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def _run_deduplication(spark, rows, **options):
    result = near_duplicate_vectors(
        with_conflicting_columns(frame(spark, VECTORS_SCHEMA, rows)), **options
    )
    return [
        (row["n_links"], row["component_id"], row["kept"])
        for row in collect_and_check(result, "vec_id")
    ]


@pytest.mark.parametrize("dimensions", [2, 64, 1500])
def test_cosine_upper_bound_is_valid_and_tight(dimensions):
    vectors = np.random.default_rng(1).standard_t(3, (300, dimensions))
    slack = Quantised.of(vectors).upper_bounds(
        slice(0, 300), slice(0, 300)
    ) - _cosine_similarity_matrix(vectors)
    assert slack.min() > -ROUNDING_TOLERANCE and np.median(slack) < 0.3


def test_matches_brute_force_including_near_threshold(spread_spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    noisy_vectors = centres[rng.integers(40, size=900)] + rng.normal(0, 0.3, (900, 16))
    angles = np.arccos([1, 0.95 + 1e-9, 0.95 - 1e-9]) * [1, 1, -1]
    borderline = np.pad(
        np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 14))
    )
    vectors = np.vstack(
        [
            noisy_vectors,
            borderline,
            np.tile(centres[0], (450, 1)),
            centres[1] * rng.random((99, 1)),
        ]
    )

    adjacency = (_cosine_similarity_matrix(vectors) >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = find_connected_components(len(vectors), np.argwhere(adjacency))
    expected = [
        (degree, component_ids[n], component_ids[n] == n)
        for n, degree in enumerate(adjacency.sum(axis=1))
    ]
    assert (
        _run_deduplication(spread_spark, enumerate(vectors), tile_values=4000)
        == expected
    )
    assert expected[900:903] == [(1, 900, True), (1, 900, False), (0, 902, True)]


def test_invalid_or_mismatched_vectors_have_no_duplicates(spark):
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2 + [[1.0], [1.0, 0.0, 0.0]]
    near_duplicates = [
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (21, [1e-300, 0.0]),
        (None, [2.0, 0.1]),
    ]
    expected = (
        [(0, n, True) for n in range(len(edge_cases))]
        + [(3, 20, True)]
        + [(3, 20, False)] * 3
    )
    assert (
        _run_deduplication(spark, [*enumerate(edge_cases), *near_duplicates])
        == expected
    )
    assert _run_deduplication(spark, []) == []


def test_only_candidates_are_compared_at_full_precision(spark, monkeypatch):
    rng = np.random.default_rng(3)
    distinct_vectors = rng.normal(size=(500, 64))
    vectors = np.vstack(
        [distinct_vectors, distinct_vectors[:10] + rng.normal(0, 0.05, (10, 64))]
    )
    candidate_counts = []

    def save_and_count_candidates(df):
        saved_df = saved(df)
        if "low" in saved_df.columns:
            candidate_counts.append(saved_df.count())
        return saved_df

    monkeypatch.setattr("seriesmart.llm.embeddings.saved", save_and_count_candidates)
    results = _run_deduplication(spark, enumerate(vectors), tile_values=4000)
    assert [component_id for _, component_id, _ in results] == [*range(500), *range(10)]
    assert candidate_counts == [20]
