"""Standalone queries that run each operator on a snapshot, to inspect or benchmark a single job step."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.datasets import VACANCIES, WORKPLACES
from seriesmart.functions import codes, dates
from seriesmart.operators import (
    catalogue,
    dimensions,
    facts,
    keys,
    numbering,
    observations,
)
from seriesmart.operators.series_years import SeriesYears
from seriesmart.runs import YearRange
from seriesmart.schemas import (
    DIM_AREA,
    DIM_SERIES,
    DIMENSION_KEYS,
    FACT_COLUMNS,
    SERIES_DATE_KEY,
)
from seriesmart.sources import responses, snapshot, wide
from seriesmart.sources.files import materialize
from seriesmart.sources.snapshot import SNAPSHOT_RUN, read_table

AREA_MEMBER_KEY = ["prefix", "area_code", "area_text"]


def _read_code_lists(spark: SparkSession, data_dir: str) -> catalogue.CodeLists:
    return snapshot.read_snapshot_code_lists(spark, data_dir).usable()


def _read_area_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "area_codes").filter("area_code IS NOT NULL")


def _compare_all_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = observations.newest_values(read_table(spark, data_dir, "observations"))
    return facts.compare_with_staged(
        facts.current_facts(read_table(spark, data_dir, "stored_facts")), latest
    )


def _compare_candidate_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare like `_compare_all_facts`, but skip most facts that the observations cannot change, as a load does."""
    staged = read_table(spark, data_dir, "observations")
    scope = SeriesYears.of(staged)
    current = facts.current_facts_in_scope(
        read_table(spark, data_dir, "stored_facts"), scope
    )
    return facts.compare_with_staged(current, scope.newest(staged), by_year=True)


def _get_max_id(table: DataFrame) -> int:
    return table.agg(F.max(table.columns[0])).first()[0] or 0


def select_dataset(
    spark: SparkSession,
    data_dir: str,
    prefixes: Sequence[str] = (WORKPLACES, VACANCIES),
) -> DataFrame:
    """Filter the observations to the given datasets."""
    return observations.select_dataset(
        read_table(spark, data_dir, "observations"), prefixes
    )


def filter_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the observations to the years that a run fetches by default."""
    years = YearRange.permitted(SNAPSHOT_RUN.today)
    return observations.filter_year_range(
        read_table(spark, data_dir, "observations"), years
    )


def stamp_audit_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each observation's `retrieval_date` to the run's timestamp."""
    df = read_table(spark, data_dir, "observations")
    return observations.stamp_audit_time(df, "retrieval_date", SNAPSHOT_RUN.time)


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all fetched data: staged rows, decoded JSON responses and unpivoted wide responses."""
    decoded = responses.decode_responses(
        responses.parse_log(read_table(spark, data_dir, "responses"))
    )
    fetched = observations.union_batches(
        read_table(spark, data_dir, "observations"),
        responses.to_staging_rows(decoded),
        wide.unpivot_series(read_table(spark, data_dir, "wide_responses")),
    )
    return observations.conform_types(
        fetched.select("prefix", *SERIES_DATE_KEY, "data")
    )


def last_write_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation per series and date."""
    return observations.last_write_wins(read_table(spark, data_dir, "observations"))


def distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct observation dates."""
    return dimensions.distinct_dates(read_table(spark, data_dir, "observations"))


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year, month and month name of every observation."""
    df = read_table(spark, data_dir, "observations")
    return df.select("obs_id", "date").withColumns(dates.date_parts("date"))


def enumerate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every combination of each dataset's codes."""
    return catalogue.enumerate_series(_read_code_lists(spark, data_dir)).select(
        *catalogue.SERIES_ORDER
    )


def compose_series_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the series code for each combination of codes."""
    return enumerate_series(spark, data_dir).withColumn(
        "series_code", codes.compose_series_code()
    )


def default_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sector under which each candidate series is stored."""
    return describe_series(spark, data_dir).select(
        "series_code", "sector_code", "sector_text"
    )


def describe_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate series with all series dimension columns except the id."""
    series = catalogue.build_series_dimension(
        _read_code_lists(spark, data_dir)
    ).withColumns(codes.default_sector())
    return series.select(*DIM_SERIES.columns[1:])


def order_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate series with its ordinal within its dataset."""
    ordered = catalogue.order_series(
        catalogue.listed_series(_read_code_lists(spark, data_dir))
    )
    return ordered.select("prefix", "series_code", "ordinal")


def batch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each dataset's candidate series into batches of the size that the source accepts."""
    return catalogue.batch_requests(order_series(spark, data_dir))


def plan_request_batches(
    spark: SparkSession, data_dir: str, start_year: int = 1995, end_year: int = 2024
) -> DataFrame:
    """Plan the requests for all candidate series, capping the year range at the maximum span of one request."""
    years = YearRange.permitted(SNAPSHOT_RUN.today, start_year, end_year)
    return catalogue.plan_requests(
        catalogue.listed_series(_read_code_lists(spark, data_dir)), years
    )


def new_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate series that are missing from the series dimension."""
    candidates = catalogue.listed_series(_read_code_lists(spark, data_dir))
    return dimensions.filter_new_by_key(
        candidates, read_table(spark, data_dir, "stored_series"), "series_code"
    )


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate keys that would be assigned to the series missing from the dimension."""
    last_id = _get_max_id(read_table(spark, data_dir, "stored_series"))
    new_series = new_by_key(spark, data_dir)
    numbered = numbering.assign_surrogate_keys(
        new_series, "series_id", catalogue.SERIES_ORDER, last_id
    )
    return numbered.rows.select("series_id", "series_code")


def new_by_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area code list rows whose (prefix, code, label) is missing from the area dimension."""
    stored = read_table(spark, data_dir, "stored_areas")
    return dimensions.filter_new_by_composite_key(
        _read_area_codes(spark, data_dir), stored, AREA_MEMBER_KEY
    )


def load_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area dimension after loading the area code list into it."""
    stored = read_table(spark, data_dir, "stored_areas")
    area_codes = _read_area_codes(spark, data_dir)
    new_areas = dimensions.load_dimension(
        area_codes, stored, AREA_MEMBER_KEY, DIM_AREA.id_column, _get_max_id(stored)
    )
    return stored.unionByName(new_areas.rows)


def lookup_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each observation's series and date ids."""
    stored = snapshot.read_stored_dimensions(spark, data_dir)
    series_lookup = keys.build_series_lookup(stored.series).select(
        "series", "series_id"
    )
    df = keys.lookup_key(
        read_table(spark, data_dir, "observations"), series_lookup, "obs_id"
    )
    return keys.lookup_date_key(df, stored.date).select(
        "obs_id", "series_id", "date_id"
    )


def lookup_key_via_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each stored series' area, sector and measure ids."""
    stored = snapshot.read_stored_dimensions(spark, data_dir)
    return keys.lookup_key_via_series(stored.series, stored).select(
        "series_id", *keys.CODE_KEYS
    )


def resolve_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each observation's five dimension keys."""
    df = read_table(spark, data_dir, "observations")
    stored = snapshot.read_stored_dimensions(spark, data_dir)
    return keys.resolve_keys(df, stored, "obs_id").select("obs_id", *DIMENSION_KEYS)


def preview_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load of the observations, counting each outcome per dataset and year."""
    return facts.count_outcomes(_compare_all_facts(spark, data_dir))


def detect_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored facts that the observations change from one non-null value to another."""
    revisions = facts.detect_revisions(_compare_candidate_facts(spark, data_dir))
    return revisions.select("fact_id", *SERIES_DATE_KEY, "old_data", "data")


def archive_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the archive rows for the revised facts."""
    revisions = facts.detect_revisions(_compare_candidate_facts(spark, data_dir))
    numbered = numbering.assign_surrogate_keys(revisions, "archive_id", SERIES_DATE_KEY)
    return facts.archive_revisions(numbered.rows, SNAPSHOT_RUN)


def upsert_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the observations into the stored facts, without assigning ids to new facts."""
    changes = (
        _compare_candidate_facts(spark, data_dir)
        .filter(facts.NEEDS_REWRITE)
        .select(*FACT_COLUMNS, "outcome")
    )
    merged = facts.upsert_fact(
        read_table(spark, data_dir, "stored_facts"),
        materialize(changes),
        inherited=True,
    )
    return merged.select("fact_id", "prefix", *SERIES_DATE_KEY, "data")
