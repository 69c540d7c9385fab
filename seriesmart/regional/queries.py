"""Entry points that run the cross-area queries on a snapshot's stored facts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart import datasets
from seriesmart.operators.views import SERIES_CODE_COLUMNS, cells, has_measure
from seriesmart.regional import places, raking, sectors, spread, totals
from seriesmart.sources.snapshot import read_table, read_stored_cells


def _areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_areas")


def _read_cells_with_area(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str],
    wanted: Column | None = None,
    together: Sequence[str] = SERIES_CODE_COLUMNS,
) -> DataFrame:
    series = totals.with_area(
        read_table(spark, data_dir, "stored_series"), _areas(spark, data_dir), *columns
    )
    return cells(
        read_table(spark, data_dir, "stored_facts"),
        series,
        wanted,
        together,
        carried=columns,
    )


def _read_unadjusted_cells(
    spark: SparkSession,
    data_dir: str,
    wanted: Column,
    together: Sequence[str] = SERIES_CODE_COLUMNS,
) -> DataFrame:
    return read_stored_cells(
        spark,
        data_dir,
        wanted & (F.col("seasonal_code") == datasets.AS_REPORTED),
        together,
    )


def _read_filled_posts(
    spark: SparkSession,
    data_dir: str,
    *only_sectors: str,
    together: Sequence[str] = SERIES_CODE_COLUMNS
) -> DataFrame:
    predicate = has_measure({datasets.WORKPLACES: [datasets.FILLED_POSTS]})
    if only_sectors:
        predicate &= F.col("sector_code").isin(*only_sectors)
    return _read_unadjusted_cells(spark, data_dir, predicate, together)


def state_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up local counts by state and area type, with subtotals and a grand total."""
    counts = _read_cells_with_area(
        spark,
        data_dir,
        ["state", "area_type_code"],
        has_measure(datasets.COUNT_MEASURES),
    )
    return totals.state_rollup(counts, _areas(spark, data_dir), datasets.NATIONAL_AREA)


def chained_state_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chain-linked monthly employment index per state that controls for changes in area coverage."""
    employment = _read_cells_with_area(
        spark, data_dir, ["state"], has_measure(datasets.EMPLOYMENT_MEASURES)
    )
    return totals.chained_state_index(employment, _areas(spark, data_dir))


def place_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot three datasets into a wide table with one row per place and period."""
    predicate = F.array("prefix", "sector_code", "measure_code").isin(
        [F.lit(list(codes)) for codes in datasets.PANEL_COLUMNS.values()]
    )
    predicate &= (F.col("seasonal_code") == datasets.AS_REPORTED) & F.col(
        "area_fips_id"
    ).isNotNull()
    areas = _areas(spark, data_dir)
    partition_key = totals.get_panel_partition_key(areas, len(datasets.PANEL_COLUMNS))
    cells_with_fips = _read_cells_with_area(
        spark, data_dir, ["area_fips_id"], predicate, partition_key
    )
    panel = totals.place_panel(cells_with_fips, areas, datasets.PANEL_COLUMNS)
    return panel.withColumn(
        "seekers_per_post",
        F.expr("if(open_posts > 0, seeking_work / open_posts, NULL)"),
    )


def area_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten local areas per measure, sector and period, with their prior-year rank."""
    cells_with_area_type = _read_cells_with_area(spark, data_dir, ["area_type_code"])
    return spread.area_rankings(
        cells_with_area_type, _areas(spark, data_dir), datasets.NATIONAL_AREA
    )


def approx_area_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles across areas for each measure, sector and period."""
    return spread.approx_area_percentiles(read_stored_cells(spark, data_dir))


def diffusion_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of areas in which each measure rose over one, three and twelve months."""
    return spread.diffusion_index(read_stored_cells(spark, data_dir))


def location_quotients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute location quotients of filled posts, measuring each area's specialisation in each sector."""
    posts = _read_filled_posts(spark, data_dir, together=["area_code", "date"])
    return sectors.location_quotients(posts, datasets.ALL_WORKPLACES)


def shift_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each area's year-over-year change in filled posts into overall, sector mix and local effects."""
    return sectors.shift_share(
        _read_filled_posts(spark, data_dir, *datasets.MAIN_SECTORS)
    )


def rake_sector_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rake prior-year filled posts by area and sector to match the current area and sector totals."""
    return raking.rake_sector_table(
        _read_filled_posts(spark, data_dir, *datasets.MAIN_SECTORS),
        datasets.MAIN_SECTORS,
    )


def link_area_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stored area rows that refer to the same place."""
    return places.link_area_identities(_areas(spark, data_dir))
