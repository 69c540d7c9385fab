"""Tests for the warehouse lifecycle: migrating from a SQL warehouse and retracting runs."""

import random
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from seriesmart import schemas
from seriesmart.plans import adoption, refresh, replay, retraction
from seriesmart.runs import Run
from seriesmart.schemas import ARCHIVE, DIMENSIONS, FACT
from seriesmart.sources.warehouse import Warehouse
from tests.support import (
    make_arrow_table,
    frame,
    make_timestamp,
    month,
    make_observations,
    collect_row_counts,
)

LEGACY_FACT_SCHEMA = (
    "fact_id int, series string, data float, date timestamp_ntz, series_id int, area_id int, sector_id int,"
    " measure_id int, date_id int, retrieval_date timestamp_ntz"
)
DAY = date(2020, 1, 1)


def _load(warehouse, run_id, *rows):
    staged_df = make_observations(warehouse.spark, *((run_id, *row) for row in rows))
    refresh.refresh_warehouse(warehouse, staged_df, Run(run_id, make_timestamp(run_id)))


def _make_legacy_dump(spark):
    values = [
        (1, "same", 5.1, 7),
        (2, "revised", 1.0, None),
        (3, "revised", 5.1, None),
        (9, None, 1.0, None),
    ]
    timestamps = {"date": datetime(2020, 1, 1), "retrieval_date": datetime(2024, 5, 1)}
    fact_rows = [
        dict(zip(("fact_id", "series", "data", "series_id"), row, strict=True))
        | timestamps
        for row in values
    ]
    legacy_tables = {
        table.name: frame(spark, table.ddl.replace("bigint", "int"))
        for table in DIMENSIONS
    }
    legacy_tables["dim_series"] = frame(
        spark,
        schemas.DIM_SERIES,
        [{"series_id": 7, "series_code": "same", "prefix": "SA"}],
    )
    legacy_tables["fact"] = spark.createDataFrame(
        make_arrow_table(LEGACY_FACT_SCHEMA, fact_rows), LEGACY_FACT_SCHEMA
    )
    archive_df = (
        legacy_tables["fact"]
        .filter("fact_id = 9")
        .selectExpr("*", "fact_id archive_id", "retrieval_date archivedate")
    )
    return legacy_tables | {"archive": archive_df}


def test_load_after_migration_does_not_archive_float_rounding_differences(
    spread_spark, tmp_path
):
    warehouse = Warehouse(spread_spark, str(tmp_path))
    adoption.migrate_sql_warehouse(warehouse, _make_legacy_dump(spread_spark))
    _load(warehouse, 2, ("same", DAY, 5.1), ("revised", DAY, 5.2), ("new", DAY, 5.1))

    assert collect_row_counts(
        warehouse.read(FACT), "fact_id", "prefix", "date", "data", "retrieval_date"
    ) == Counter(
        [
            (1, "SA", DAY, 5.1, make_timestamp(1)),
            (3, "re", DAY, 5.2, make_timestamp(1)),
            (10, "ne", DAY, 5.1, make_timestamp(2)),
        ]
    )
    assert collect_row_counts(warehouse.read(ARCHIVE), "archive_id", "data") == Counter(
        [(9, 1.0), (10, 5.099999904632568)]
    )
    assert collect_row_counts(
        warehouse.read(schemas.REMOVED_FACTS), "fact_id"
    ) == Counter([(2,), (9,)])
    with pytest.raises(ValueError, match="already has rows"):
        adoption.migrate_sql_warehouse(warehouse, _make_legacy_dump(spread_spark))


def test_migration_reports_all_schema_errors_before_writing(spark, warehouse):
    legacy_tables = _make_legacy_dump(spark)
    legacy_tables["fact"] = (
        legacy_tables["fact"]
        .drop("date")
        .withColumns({"data": F.lit("n/a"), "area_id": F.lit(1.5)})
    )
    del legacy_tables["dim_area"]
    with pytest.raises(
        ValueError,
        match="dim_area is missing.*date is missing.*area_id is double.*data has values",
    ):
        adoption.migrate_sql_warehouse(warehouse, legacy_tables)
    assert not warehouse.has_table(FACT)


def test_retracting_runs_in_any_order_equals_never_loading_them(spark, warehouse):
    rng = random.Random(1)
    keys = [(f"AA{n}", month(n % 24)) for n in range(300)]
    rows = [
        (run_id, *key, rng.choice([1.0, 2.0, None]))
        for run_id in range(1, 5)
        for key in rng.sample(keys, 180)
    ]
    retraction.enable_journal(warehouse)
    replay.replay_runs(
        warehouse, make_observations(spark, *(row for row in rows if row[0] < 4))
    )
    _load(warehouse, 4, *(row[1:] for row in rows if row[0] == 4))
    initial_ids = collect_row_counts(warehouse.read(FACT), "series", "fact_id")
    initial_archive_count = warehouse.read(ARCHIVE).count()

    for retracted_run_ids in ([2], [2, 1], [2, 1, 4]):
        retraction.retract_run(warehouse, retracted_run_ids[-1])
        expected_facts, expected_archive = {}, []
        for run_id, series, _, data in (
            row for row in rows if row[0] not in retracted_run_ids
        ):
            if (
                None not in (data, expected_facts.get(series))
                and data != expected_facts[series]
            ):
                expected_archive.append((series, run_id, expected_facts[series]))
            expected_facts[series] = data
        assert collect_row_counts(warehouse.read(FACT), "series", "data") == Counter(
            expected_facts.items()
        )
        assert collect_row_counts(
            warehouse.read(ARCHIVE), "series", "run_id", "data"
        ) == Counter(expected_archive)

    assert collect_row_counts(warehouse.read(FACT), "series", "fact_id") <= initial_ids
    retracted_df = warehouse.read(schemas.RETRACTED_ROWS)
    assert (
        retracted_df.filter(
            f"table_name = 'archive' AND row_id <= {initial_archive_count}"
        ).count()
        == initial_archive_count
    )
    folders_before = warehouse.folders(FACT)
    retraction.retract_run(warehouse, 2)
    replay.replay_runs(warehouse, make_observations(spark, *rows))
    assert warehouse.folders(FACT) == folders_before
    with pytest.raises(ValueError, match="journal"):
        retraction.retract_run(warehouse, 5)
