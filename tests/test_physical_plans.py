"""Tests for the physical plans of report queries when no table is small enough to broadcast."""

import re

import pytest

from seriesmart.operators import queries as operators
from seriesmart.quality import queries as quality
from seriesmart.regional import queries as regional
from seriesmart.revisions import queries as revisions
from seriesmart.sources import queries as sources
from seriesmart.timeseries import queries as timeseries


@pytest.fixture
def plan_of(spread_spark, small_dir, capsys):
    def explain_query(query):
        query(spread_spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (operators.preview_refresh, 3),
        (quality.flag_outliers, 2),
        (revisions.facts_as_of, 1),
        (revisions.revision_history, 2),
        (revisions.revision_triangle, 2),
        (revisions.realtime_growth, 2),
        (timeseries.period_changes, 2),
        (timeseries.period_averages, 2),
        (timeseries.fill_gaps, 2),
        (timeseries.seasonal_decomposition, 2),
        (timeseries.find_level_shifts, 2),
        (timeseries.downturn_recovery, 2),
    ],
)
def test_reports_avoid_python_udfs_preaggregate_and_limit_shuffles(
    plan_of, query, shuffles
):
    plan = plan_of(query)
    node_names = " ".join(re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE))
    assert node_names.count("Exchange") == shuffles
    assert not re.search(r"Scan( Filter| Project)* Exchange", node_names)
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


def test_year_filter_is_pushed_down_to_parquet_scan(plan_of):
    plan = plan_of(operators.filter_year_range)
    assert (
        "GreaterThanOrEqual(date,2023-01-01), LessThanOrEqual(date,2024-12-31)" in plan
    )


def test_place_panel_pushes_down_series_filter_and_prunes_columns(plan_of):
    plan = plan_of(regional.place_panel)
    assert "GreaterThanOrEqual(series_id," in plan
    assert (
        "ReadSchema: struct<fact_id:bigint,date:date,data:double,series_id:bigint>"
        in plan
    )


@pytest.mark.parametrize(
    "query",
    [regional.location_quotients, regional.place_panel, quality.audit_fact_keys],
)
def test_fact_table_is_scanned_at_most_twice(spread_spark, small_dir, query):
    status_store = spread_spark._jsparkSession.sharedState().statusStore()

    def list_executions():
        spread_spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList()

    spread_spark.range(1).count()
    first_execution_id = list_executions().last().executionId() + 1
    query(spread_spark, small_dir).toArrow()
    graphs = (
        status_store.planGraph(n).allNodes()
        for n in range(first_execution_id, list_executions().last().executionId() + 1)
    )
    nodes = [
        graph.apply(index).desc() for graph in graphs for index in range(graph.size())
    ]
    assert (
        1
        <= sum(node.startswith("FileScan") and "stored_facts" in node for node in nodes)
        <= 2
    )


def test_largest_revisions_applies_partial_limit_before_shuffle(plan_of):
    assert "row_number(), 20, Partial" in plan_of(revisions.largest_revisions)


@pytest.mark.parametrize("query", [sources.conform_types, quality.fetch_run_report])
def test_response_bodies_are_parsed_once(plan_of, query):
    assert plan_of(query).count("from_json") == 1
