"""Warehouse jobs that run against a snapshot. Each uses a temporary warehouse and returns the data it wrote."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart import schemas
from seriesmart.functions.values import finite_or_null
from seriesmart.operators.facts import CHANGED_OUTCOMES
from seriesmart.operators.joins import repartition_by_row_count, bloom_prefilter
from seriesmart.operators.labels import join_labels_by_keys
from seriesmart.operators.observations import union_batches
from seriesmart.operators.series_years import (
    SERIES_YEAR_COLUMNS,
    YEARLY_JOIN_KEY,
    join_by_year,
    with_year,
)
from seriesmart.plans import (
    backfill,
    dimensions,
    extract,
    load,
    refresh,
    replay,
    retraction,
    retry,
)
from seriesmart.plans.isolation import BisectingSource
from seriesmart.runs import Run
from seriesmart.schemas import SERIES_DATE_KEY
from seriesmart.sources import responses, snapshot
from seriesmart.sources.fetching import REQUEST_KEY, TableSource
from seriesmart.sources.snapshot import SNAPSHOT_RUN, read_table
from seriesmart.sources.warehouse import Warehouse

# Matches any character that the source does not allow in a series code.
MALFORMED_CODE_PATTERN = "[^A-Z0-9]"


def _build_source(
    spark: SparkSession, data_dir: str, refuses: str | None = None
) -> TableSource:
    return TableSource(read_table(spark, data_dir, "observations"), refuses)


def _get_latest_run_ids(observations: DataFrame, count: int) -> list[int]:
    return [
        row.run_id
        for row in observations.select("run_id")
        .distinct()
        .orderBy(F.desc("run_id"))
        .take(count)
    ]


def _read_facts_with_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return all facts with their outcome and archived value from the latest load."""
    staged_keys = warehouse.read(schemas.STAGING).selectExpr(
        *SERIES_DATE_KEY, "1 AS effect"
    )
    changes = warehouse.read(schemas.FACT_CHANGES).selectExpr(
        *SERIES_DATE_KEY,
        f"CASE WHEN outcome = 'new' THEN 3 WHEN outcome IN {CHANGED_OUTCOMES} THEN 2 ELSE 0 END AS effect",
        "if(outcome = 'revised', old_data, NULL) AS archived_data",
    )
    facts = warehouse.read(schemas.FACT)
    effects = repartition_by_row_count(
        with_year(union_batches(staged_keys.distinct(), changes)),
        facts.count(),
        SERIES_YEAR_COLUMNS,
    )
    effects = effects.groupBy(*YEARLY_JOIN_KEY)
    effects = effects.agg(
        F.max("effect").alias("effect"), F.max("archived_data").alias("archived_data")
    )
    outcome = F.expr(
        "array('kept', 'unchanged', 'updated', 'inserted')[coalesce(effect, 0)]"
    )
    return join_by_year(facts, effects, "left").withColumn("outcome", outcome)


def build_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dimensions in an empty warehouse from the CSV code lists and return the series dimension."""
    warehouse = snapshot.create_empty_warehouse(spark)
    dimensions.build_dimensions(
        warehouse, snapshot.export_code_lists(spark, data_dir), strict=False
    )
    return warehouse.read(schemas.DIM_SERIES)


def update_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the existing dimensions from the CSV code lists and return the new and relabelled members."""
    warehouse = snapshot.create_snapshot_warehouse(spark, data_dir)
    added_members = dimensions.build_dimensions(
        warehouse, snapshot.export_code_lists(spark, data_dir), strict=False
    )
    return union_batches(
        *(
            members.selectExpr(
                f"'{name}' AS dimension",
                f"{name}_id AS member_id",
                "prefix",
                f"{name}_code AS code",
                (
                    "string(NULL) AS label"
                    if name == "series"
                    else f"{name}_text AS label"
                ),
            )
            for name, members in added_members._asdict().items()
        )
    )


def load_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append missing observation dates to the date dimension and return the new rows."""
    with snapshot.create_snapshot_warehouse(spark, data_dir).update() as update:
        return dimensions.add_dates(update, read_table(spark, data_dir, "observations"))


def extract_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return all datasets for the default years, using a source that rejects malformed codes."""
    code_lists = snapshot.read_snapshot_code_lists(spark, data_dir).usable()
    source = _build_source(spark, data_dir, refuses=MALFORMED_CODE_PATTERN)
    staged = extract.extract_to_staging(
        snapshot.create_empty_warehouse(spark), code_lists, source, SNAPSHOT_RUN
    )
    return staged.drop("start_year", "end_year")


def stage_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the logged responses into typed staging rows."""
    return extract.stage_responses(
        snapshot.create_empty_warehouse(spark), read_table(spark, data_dir, "responses")
    )


def quarantine_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return dead letters for the failures in the response log."""
    parsed = responses.parse_log(read_table(spark, data_dir, "responses"))
    with snapshot.create_empty_warehouse(spark).update() as update:
        return extract.append_dead_letters(update, parsed)


def rejected_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the invalid data points in the logged responses."""
    decoded = responses.decode_responses(
        responses.parse_log(read_table(spark, data_dir, "responses"))
    )
    with snapshot.create_empty_warehouse(spark).update() as update:
        return extract.append_rejected_points(update, decoded).drop("run_id")


def unpivot_wide_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide responses into a single long-format table of observations."""
    wide_responses = read_table(spark, data_dir, "wide_responses")
    return extract.unpivot_wide_responses(
        snapshot.create_empty_warehouse(spark), wide_responses
    )


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all observations as a single load and return the fact table."""
    warehouse = snapshot.create_snapshot_warehouse(spark, data_dir)
    refresh.refresh_warehouse(
        warehouse, read_table(spark, data_dir, "observations"), SNAPSHOT_RUN
    )
    return warehouse.read(schemas.FACT).drop("year")


def resume_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load between its two steps, resume it, rerun it, and return the fact and archive rows."""
    staged = read_table(spark, data_dir, "observations")
    interrupted_warehouse = snapshot.create_snapshot_warehouse(spark, data_dir)
    refresh.begin_load(interrupted_warehouse, staged, SNAPSHOT_RUN)
    refresh.refresh_warehouse(
        Warehouse(spark, interrupted_warehouse.root), staged, SNAPSHOT_RUN
    )
    recovered_warehouse = Warehouse(spark, interrupted_warehouse.root)
    refresh.refresh_warehouse(recovered_warehouse, staged, SNAPSHOT_RUN)
    return union_batches(
        *(
            recovered_warehouse.read(table).selectExpr(
                f"'{table.name}' AS table_name", *SERIES_DATE_KEY, "data"
            )
            for table in (schemas.FACT, schemas.ARCHIVE)
        )
    )


def replay_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the observations in run order and return the resulting archive."""
    warehouse = snapshot.create_snapshot_warehouse(spark, data_dir)
    replay.replay_runs(warehouse, read_table(spark, data_dir, "observations"))
    archive = warehouse.read(schemas.ARCHIVE)
    return archive.select(
        "archive_id",
        "run_id",
        *SERIES_DATE_KEY,
        "data",
        "retrieval_date",
        "archivedate",
    )


def load_dataset(
    spark: SparkSession,
    data_dir: str,
    prefix: str = "QW",
    start_year: int = 2013,
    end_year: int = 2024,
) -> DataFrame:
    """Load one dataset and return all facts with their load outcome and archived value."""
    warehouse = snapshot.create_snapshot_warehouse(spark, data_dir)
    code_lists_dir = snapshot.export_code_lists(spark, data_dir)
    source = _build_source(spark, data_dir)
    load.load_dataset(
        warehouse,
        code_lists_dir,
        source,
        SNAPSHOT_RUN,
        prefix,
        start_year,
        end_year,
        strict=False,
    )
    return _read_facts_with_outcomes(warehouse).select(
        *SERIES_DATE_KEY, "data", "outcome", "archived_data"
    )


def retract_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all runs, retract the second-to-last one, and return the fact and archive rows."""
    warehouse = snapshot.create_snapshot_warehouse(spark, data_dir)
    observations = read_table(spark, data_dir, "observations")
    retraction.enable_journal(warehouse)
    replay.replay_runs(warehouse, observations)
    for run_id in _get_latest_run_ids(observations, 2)[1:]:
        retraction.retract_run(warehouse, run_id)
    tables = (
        warehouse.read(table).withColumn("table_name", F.lit(table.name))
        for table in (schemas.FACT, schemas.ARCHIVE)
    )
    return union_batches(*tables).select(
        "table_name", *SERIES_DATE_KEY, "run_id", "data"
    )


def bootstrap_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from scratch and return its facts, joined to their labels on the dimension keys."""
    warehouse = snapshot.create_empty_warehouse(spark)
    code_lists_dir = snapshot.export_code_lists(spark, data_dir)
    source = _build_source(spark, data_dir)
    load.bootstrap_warehouse(
        warehouse, code_lists_dir, source, SNAPSHOT_RUN, strict=False
    )
    return join_labels_by_keys(
        warehouse.read(schemas.FACT), dimensions.read_dimensions(warehouse)
    )


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill newly listed series and return each row with its year range and whether the fact already existed."""
    warehouse = snapshot.create_snapshot_warehouse(spark, data_dir)
    code_lists = snapshot.read_snapshot_code_lists(spark, data_dir).usable()
    backfill.backfill_history(
        warehouse, code_lists, _build_source(spark, data_dir), SNAPSHOT_RUN
    )
    inserted = (
        warehouse.read(schemas.FACT_CHANGES)
        .filter("outcome = 'new'")
        .select(*SERIES_DATE_KEY, "outcome")
    )
    backfilled = warehouse.read(schemas.BACKFILL_STAGING).join(
        inserted, SERIES_DATE_KEY, "left"
    )
    return backfilled.selectExpr(
        *SERIES_DATE_KEY,
        "data",
        "start_year",
        "end_year",
        "outcome IS NULL AS was_stored",
    )


def retry_failed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry the unresolved failures in the response log and return each series code with its staged data points."""
    warehouse = snapshot.create_empty_warehouse(spark)
    retry.record_response_log(warehouse, read_table(spark, data_dir, "responses"))
    retry.retry_failed_series(warehouse, _build_source(spark, data_dir), SNAPSHOT_RUN)
    requested_series = warehouse.read(schemas.REQUESTS).withColumn(
        "series", F.explode("series")
    )
    retry_results = requested_series.join(
        warehouse.read(schemas.STAGING), [*REQUEST_KEY, "series"], "left"
    )
    return retry_results.select(*REQUEST_KEY, *SERIES_DATE_KEY, "data")


def isolate_broken_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each code in the rejected batches with its status (`broken`, `no_data` or `recovered`) and any data."""
    warehouse = snapshot.create_empty_warehouse(spark)
    code_lists = snapshot.read_snapshot_code_lists(spark, data_dir).usable()
    source = BisectingSource(
        _build_source(spark, data_dir, refuses=MALFORMED_CODE_PATTERN)
    )
    staged = extract.extract_to_staging(warehouse, code_lists, source, SNAPSHOT_RUN)
    dead_letters = warehouse.read(schemas.DEAD_LETTERS)
    rejected_requests = warehouse.read(schemas.REQUESTS).join(
        dead_letters, REQUEST_KEY, "left_semi"
    )
    recovered = staged.selectExpr(*SERIES_DATE_KEY, "data", "'recovered' AS status")
    statuses = union_batches(
        recovered, dead_letters.selectExpr("series", "'broken' AS status")
    )
    codes = rejected_requests.selectExpr(
        "prefix", "batch_id", "explode(series) AS series"
    ).join(statuses, "series", "left")
    return codes.selectExpr(
        "prefix",
        "batch_id",
        *SERIES_DATE_KEY,
        "data",
        "coalesce(status, 'no_data') AS status",
    )
