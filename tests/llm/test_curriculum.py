import random

import numpy as np
import pandas as pd
import pytest

from seriesmart.llm import curriculum
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_and_check,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import frame

SCHEDULES_SCHEMA = "source string, weights array<double>"


def _make_corpus(spark, docs_per_source):
    rng = random.Random(1)
    sources = [
        source for source, count in docs_per_source.items() for _ in range(count)
    ]
    rows = [
        (n, "word " * rng.randint(5, 15), None, source)
        for n, source in enumerate(sources)
    ]
    return with_conflicting_columns(frame(spark, DOCUMENTS_SCHEMA, rows))


def test_redistributes_excess_until_no_source_exceeds_cap(spread_spark):
    docs = _make_corpus(spread_spark, {"B": 4, "a": 24, "é": 200, None: 100})
    schedules = curriculum.assign_schedules_round_robin(docs, [(5, 5), (2, 2), (1, 1)])
    plan = pd.DataFrame(
        collect_and_check(curriculum.plan_curriculum(docs, schedules))
    ).fillna({"source": "none"})
    plan["taken"] = plan["size"] * plan["positions"].map(len)
    sources = plan.groupby("source").agg(
        {"size": "sum", "source_size": "first", "target": "first", "taken": "sum"}
    )

    # Source "B" exceeds its cap immediately; "a" only after receiving its share of the excess from "B".
    caps = 3 * sources["size"][["B", "a"]]
    total_size = plan["size"].sum()
    assert total_size * 2 / 13 < caps["a"]
    unit_share = (total_size - caps.sum()) / 6
    assert sources["target"].to_dict() == pytest.approx(
        {**caps, "é": unit_share, "none": 5 * unit_share}
    )
    assert (sources["size"] == sources["source_size"]).all()
    assert ((sources["taken"] - sources["target"]).abs() <= 7.5).all() and plan[
        "positions"
    ].map(len).max() == 3


def test_training_order_follows_schedules(spark):
    weights = {
        "early": [4.0, 0.0, 0.0],
        "late": [0.0, 1.0, 2.0],
        "steady": [1.0, 1.0, 1.0],
    }
    docs = _make_corpus(
        spark, {"early": 300, "late": 150, "steady": 300, "unscheduled": 10}
    )
    plan = curriculum.plan_curriculum(
        docs, frame(spark, SCHEDULES_SCHEMA, weights.items()), budget=6000
    )
    order = curriculum.training_order(plan).toArrow().to_pandas()
    assert order["position"].is_monotonic_increasing and set(order["source"]) == set(
        weights
    )
    np.testing.assert_allclose(order["position"], order["size"].cumsum(), atol=30)

    grid = np.linspace(0, 2, 20_001)
    cumulative_targets = {
        source: np.interp(grid, [0, 1, 2], knots).cumsum() / 10
        for source, knots in weights.items()
    }
    for source, source_rows in order.groupby("source"):
        expected = np.interp(
            source_rows["position"],
            sum(cumulative_targets.values()),
            cumulative_targets[source],
        )
        np.testing.assert_allclose(
            source_rows["size"].cumsum() - source_rows["size"] / 2, expected, atol=1
        )


def test_plan_is_independent_of_partitioning(spark, spread_spark):
    def plan_positions(session, n_partitions):
        docs = _make_corpus(session, {"a": 50, "b": 30}).repartition(n_partitions)
        rows = collect_and_check(
            curriculum.plan_curriculum(
                docs, curriculum.assign_schedules_round_robin(docs, [(1, 9), (1, 1)])
            )
        )
        return [[round(position, 6) for position in row["positions"]] for row in rows]

    assert plan_positions(spark, 1) == plan_positions(spread_spark, 5)


def test_handles_edge_case_rows_and_empty_input(spark):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice"]
    docs = documents(spark, texts, [*range(len(EDGE_CASE_TEXTS)), None, None])
    schedules = frame(spark, SCHEDULES_SCHEMA, [(None, [0.0, 1.0])])
    rows = collect_and_check(curriculum.plan_curriculum(docs, schedules))
    assert [row["size"] for row in rows] == [len(split_words(text)) for text in texts]
    assert all(len(row["positions"]) == (row["size"] > 0) for row in rows)
    assert curriculum.training_order(
        curriculum.plan_curriculum(docs.limit(0), schedules.limit(0))
    ).isEmpty()


@pytest.mark.parametrize(
    "weights", [[[1.0]], [[1.0, -1.0]], [[1.0, None]], [[1.0, 1.0], [1.0, 1.0]]]
)
def test_rejects_invalid_schedules(spark, weights):
    with pytest.raises(ValueError, match="schedule"):
        curriculum.plan_curriculum(
            documents(spark, ["a"]),
            frame(spark, SCHEDULES_SCHEMA, [("a", knots) for knots in weights]),
        )
