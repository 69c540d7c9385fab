"""Queries that run each reader and writer in isolation against a snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart import schemas
from seriesmart.operators.catalogue import (
    normalize_code_lists,
    listed_series,
    plan_requests,
)
from seriesmart.operators.observations import union_batches
from seriesmart.plans import extract
from seriesmart.runs import YearRange
from seriesmart.sources import code_lists, responses, snapshot, wide
from seriesmart.sources.fetching import TableSource
from seriesmart.sources.snapshot import SNAPSHOT_RUN, read_table


def _read_registered_areas(spark: SparkSession, folder: str) -> DataFrame:
    prefixes = code_lists.registered_prefixes(code_lists.scan_registry(spark, folder))
    paths = code_lists.find_lists(spark, folder, prefixes)["area"]
    return code_lists.scan_code_list(spark, schemas.AREA_LIST, list(paths.values()))


def _read_decoded_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.decode_responses(
        responses.parse_log(read_table(spark, data_dir, "responses"))
    )


def read_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code list records of all registered datasets after a round trip through CSV."""
    folder = snapshot.export_code_lists(spark, data_dir)
    return normalize_code_lists(
        code_lists.read_code_lists(spark, folder, strict=False).codes
    )


def scan_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry records with the number of distinct area codes in each dataset."""
    folder = snapshot.export_code_lists(spark, data_dir)
    area_counts = (
        _read_registered_areas(spark, folder)
        .groupBy("prefix")
        .agg(F.count_distinct("area_code").alias("n"))
    )
    registry = code_lists.scan_registry(spark, folder).join(
        area_counts, "prefix", "left"
    )
    return registry.selectExpr(*schemas.REGISTRY.columns, "coalesce(n, 0) AS n_areas")


def scan_code_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records from the area files of the registered datasets."""
    return _read_registered_areas(spark, snapshot.export_code_lists(spark, data_dir))


def tag_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area code with the prefixes of the datasets that list it."""
    areas = scan_code_list(spark, data_dir).filter("area_code IS NOT NULL")
    return areas.groupBy("area_code").agg(
        F.sort_array(F.collect_set("prefix")).alias("prefixes")
    )


def scan_optional_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count series per dataset and sector, using an empty sector code for datasets without sectors."""
    lists = code_lists.read_code_lists(
        spark, snapshot.export_code_lists(spark, data_dir), strict=False
    )
    return (
        listed_series(lists)
        .groupBy("prefix", "sector_code")
        .agg(F.count("*").alias("n_series"))
    )


def fetch_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch all listed series from the observations table for the default year range."""
    years = YearRange.permitted(SNAPSHOT_RUN.today)
    requests = plan_requests(
        listed_series(snapshot.read_snapshot_code_lists(spark, data_dir).usable()),
        years,
    )
    return (
        TableSource(read_table(spark, data_dir, "observations"))
        .answer(requests, SNAPSHOT_RUN, years)
        .points
    )


def decode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw data points from all successful responses."""
    return _read_decoded_responses(spark, data_dir).select(
        "response_id", "point_no", "series", "raw_date", "raw_value"
    )


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed data points from all successful responses. Unparseable dates and values become null."""
    return _read_decoded_responses(spark, data_dir).select(
        "response_id", "point_no", "series", "date", "data"
    )


def unpivot_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide responses to one row per cell, including cells without a series or date."""
    return wide.unpivot_series(read_table(spark, data_dir, "wide_responses"))


def stage_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the results of `fetch_series` into the staging table and return it."""
    with snapshot.create_empty_warehouse(spark).update() as update:
        return extract.stage_observations(
            update, fetch_series(spark, data_dir), SNAPSHOT_RUN
        )


def ensure_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create any missing star-schema tables and return the row count and maximum ID of all eight."""
    tables = (*schemas.DIMENSIONS, schemas.STAGING, schemas.FACT, schemas.ARCHIVE)
    warehouse = snapshot.create_snapshot_warehouse(spark, data_dir)
    warehouse.ensure_tables(*tables)
    return union_batches(
        *(
            warehouse.read(table).selectExpr(
                f"'{table.name}' AS table_name",
                "count(*) AS n_rows",
                f"max({table.id_column}) AS last_id",
            )
            for table in tables
        )
    )
