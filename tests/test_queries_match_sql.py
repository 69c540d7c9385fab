"""Compare each built-in query with its reference SQL on an edge-case snapshot and an empty snapshot."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from seriesmart.cli import QUERY_PACKAGES, discover_queries
from seriesmart.schemas import SNAPSHOT_TABLES
from tests.awkward import EDGE_CASE_ROWS
from tests.support import assert_same_table, run_sql, write_snapshot

QUERIES = discover_queries()
SQL = {
    constant_name.lower(): sql
    for package in QUERY_PACKAGES
    if find_spec(f"seriesmart.{package}.sql")
    for constant_name, sql in vars(import_module(f"seriesmart.{package}.sql")).items()
    if constant_name.lower() in QUERIES
}
CASES = [
    *(("awkward", name) for name in QUERIES),
    *(("empty", name) for name in QUERIES),
]


@pytest.fixture(scope="module")
def folders(spark, small_dir, tmp_path_factory) -> dict[str, str]:
    tables = {
        name: pq.read_table(f"{small_dir}/{name}.parquet").to_pylist()
        + EDGE_CASE_ROWS[name]
        for name in SNAPSHOT_TABLES
    }
    edge_case_dir = write_snapshot(str(tmp_path_factory.mktemp("awkward")), tables)
    empty_dir = write_snapshot(str(tmp_path_factory.mktemp("empty")), {})
    return {"awkward": edge_case_dir, "spread": edge_case_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(
    request, spark, spread_spark, folders
) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future per selected case. Queries run concurrently because planning dominates on small tables."""

    def run_query(setting: str, name: str) -> pa.Table:
        return QUERIES[name](
            spread_spark if setting == "spread" else spark, folders[setting]
        ).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["setting"], case["name"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("setting", "name"), CASES)
def test_query_runs_and_matches_reference_sql(results, folders, setting, name):
    result = results[setting, name].result()
    if name in SQL:
        assert_same_table(result, run_sql(SQL[name], folders[setting]))
    else:
        assert (result.num_rows == 0) == (setting == "empty")
