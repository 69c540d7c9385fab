"""Helpers for building small tables and for comparing results."""

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from datetime import UTC, date, datetime
from pathlib import Path
from typing import Any, NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seriesmart.operators.views import points
from seriesmart.schemas import OBSERVATIONS, SNAPSHOT_TABLES, Table

AREA_HEADER = "area_type_code,area_code,area_text,state,state_id,area_fips_id\n"

# Dataset AA has capitalised file names and no sectors; measure code 03 has a different meaning in each dataset.
LIST_FILES = {
    "prefix.csv": "prefix,prefix_desc,prefix_long\nAA,Households,HH\nBB,Workplaces,WP",
    "AA/Area_Codes.csv": AREA_HEADER + "3,01,North,NO,01,001\n3,02,South,SO,02,002",
    "AA/Measure_Codes.csv": "measure_code,measure_text\n03,Rate",
    "AA/SEASONAL_CODES.CSV": "seasonal_code,seasonal_text\nU,As reported",
    "BB/area_codes.csv": AREA_HEADER + "3,01,North,NO,01,001",
    "BB/measure_codes.csv": "measure_code,measure_text\n03,Pay",
    "BB/seasonal_codes.csv": "seasonal_code,seasonal_text\nU,As reported",
    "BB/sector_codes.csv": "sector_code,sector_text\n000,All\n100,Farms",
}


def month(offset: int) -> date:
    """Return the first day of the month `offset` months after January 2020."""
    return date(2020 + offset // 12, offset % 12 + 1, 1)


def make_timestamp(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 5, day, hour, tzinfo=UTC)


def make_arrow_table(table: Table | str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    schema = to_arrow_schema(
        StructType.fromDDL(table if isinstance(table, str) else table.ddl)
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(
    spark: SparkSession, table: Table | str, rows: Iterable[Mapping | tuple] = ()
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def make_observations(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build observations from (run_id, series, date, data) tuples in arrival order. Run n is fetched on May n."""
    observation_rows = [
        (
            obs_id,
            run_id,
            (series or "AA")[:2],
            series,
            day,
            data,
            make_timestamp(run_id),
        )
        for obs_id, (run_id, series, day, data) in enumerate(rows, start=1)
    ]
    return frame(spark, OBSERVATIONS, observation_rows)


def make_points(
    spark: SparkSession, series: Mapping[str, Iterable[float]]
) -> DataFrame:
    """Build data points for monthly series starting in January 2020. NaN marks a missing value."""
    return points(make_facts(spark, series))


def make_facts(spark: SparkSession, series: Mapping[str, Iterable[float]]) -> DataFrame:
    records = [
        (name, month(offset), float(value))
        for name, values in series.items()
        for offset, value in enumerate(values)
    ]
    rows = [(fact_id, *row) for fact_id, row in enumerate(records, start=1)]
    return frame(spark, "fact_id bigint, series string, date date, data double", rows)


def write_lists(output_dir: Path, files: Mapping[str, str]) -> str:
    for name, text in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(text.encode())
    return str(output_dir)


def write_snapshot(
    output_dir: str, tables: Mapping[str, Iterable[Mapping | tuple]]
) -> str:
    """Write a Parquet snapshot. Tables omitted from `tables` are written empty."""
    for name, table in SNAPSHOT_TABLES.items():
        pq.write_table(
            make_arrow_table(table, tables.get(name, ())),
            f"{output_dir}/{name}.parquet",
        )
    return output_dir


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, with timestamps in UTC."""
    rows = (df.select(*columns) if columns else df).toArrow().to_pylist()
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row.values())
        for row in rows
    )


class ShuffleMetrics(NamedTuple):
    """An action's result, its shuffle write totals, and the highest per-stage average of shuffle rows read per task."""

    result: Any
    n_rows: int
    n_bytes: int
    rows_per_task: float


def measure_shuffle(spark: SparkSession, action: Callable[[], Any]) -> ShuffleMetrics:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return ShuffleMetrics(
        result,
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.shuffleWriteBytes() for stage in stages),
        max(stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages),
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SNAPSHOT_TABLES:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(conn.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring order and allowing for floating-point error."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    list_cols = [field.name for field in actual.schema if pa.types.is_list(field.type)]
    exact_cols = [
        name for name in actual.column_names if name not in float_cols + list_cols
    ]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols + float_cols:
        assert actual[name].type == expected[name].type, name
    for name in exact_cols:
        assert actual[name].equals(expected[name]), _first_difference(
            actual, expected, name
        )
    for name in list_cols:
        assert actual[name].to_pylist() == expected[name].to_pylist(), name
    for name in float_cols:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls of {name}"
        np.testing.assert_allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            rtol=1e-10,
            atol=1e-9,
            err_msg=name,
        )


def _first_difference(actual: pa.Table, expected: pa.Table, column: str) -> str:
    pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
    return next(
        f"{column}: {left} != {right}"
        for left, right in pairs
        if left[column] != right[column]
    )
