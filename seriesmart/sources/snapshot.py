"""Read snapshots: directories containing the code lists, fetch logs and warehouse tables as Parquet.

The predefined queries in each package's `queries` module take a SparkSession and a snapshot directory. They
never modify the snapshot: loads and repairs run in a temporary warehouse. Reports that need only facts and
dimensions also accept a warehouse directory.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession

from seriesmart import schemas
from seriesmart.operators import views
from seriesmart.operators.catalogue import CodeLists
from seriesmart.operators.keys import Dimensions
from seriesmart.runs import Run
from seriesmart.sources.code_lists import write_code_lists
from seriesmart.sources.files import create_scratch_folder
from seriesmart.sources.warehouse import Warehouse

# Fixed run used by the predefined queries when loading a snapshot.
SNAPSHOT_RUN = Run.at(datetime(2024, 5, 1, tzinfo=UTC))

SNAPSHOT_NAME_BY_TABLE = {
    schemas.DIM_SERIES: "stored_series",
    schemas.DIM_AREA: "stored_areas",
    schemas.DIM_SECTOR: "stored_sectors",
    schemas.DIM_MEASURE: "stored_measures",
    schemas.DIM_DATE: "stored_dates",
    schemas.FACT: "stored_facts",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a snapshot table with its declared schema, or the equivalent table if `data_dir` is a warehouse."""
    for table, snapshot_name in SNAPSHOT_NAME_BY_TABLE.items():
        if name == snapshot_name and (
            warehouse := Warehouse(spark, data_dir)
        ).has_table(table):
            return warehouse.read(table).select(*schemas.SNAPSHOT_TABLES[name].columns)
    return spark.read.schema(schemas.SNAPSHOT_TABLES[name].ddl).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_stored_dimensions(spark: SparkSession, data_dir: str) -> Dimensions:
    return Dimensions(
        *(
            read_table(spark, data_dir, SNAPSHOT_NAME_BY_TABLE[table])
            for table in schemas.DIMENSIONS
        )
    )


def read_stored_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.points(read_table(spark, data_dir, "stored_facts"))


def read_stored_cells(
    spark: SparkSession,
    data_dir: str,
    predicate: Column | None = None,
    together: Sequence[str] = views.SERIES_CODE_COLUMNS,
) -> DataFrame:
    facts_df, series_df = (
        read_table(spark, data_dir, name) for name in ("stored_facts", "stored_series")
    )
    return views.cells(facts_df, series_df, predicate, together)


def read_snapshot_code_lists(spark: SparkSession, data_dir: str) -> CodeLists:
    table_names = ("datasets", "code_lists", "area_codes")
    return CodeLists.from_tables(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def export_code_lists(spark: SparkSession, data_dir: str) -> str:
    """Export the snapshot's code lists as CSV files to a temporary directory and return its path."""
    output_dir = create_scratch_folder(spark, "lists")
    write_code_lists(
        read_snapshot_code_lists(spark, data_dir),
        output_dir,
        capitalised=(schemas.MEASURE_LIST, schemas.SEASONAL_LIST),
    )
    return output_dir


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))


def create_snapshot_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse seeded with the snapshot's facts and dimensions."""
    warehouse = create_empty_warehouse(spark)
    with warehouse.update() as update:
        for table, name in SNAPSHOT_NAME_BY_TABLE.items():
            update.adopt(table, f"{data_dir}/{name}.parquet")
    return warehouse
