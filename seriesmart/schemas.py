"""Schemas and storage layouts for every table that the jobs read or write."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

SERIES_DATE_KEY = ["series", "date"]
DIMENSION_KEYS = ["series_id", "area_id", "sector_id", "measure_id", "date_id"]


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and storage layout. `ddl` lists columns as `name type` and struct fields as `name: type`.

    `derived` holds SQL expressions for columns used only for partitioning. A table with `sort_by` is
    shuffled by its partition columns and sorted on write; other tables are written as is.
    `compression` is the Parquet codec to use if the session does not set one.
    """

    name: str
    ddl: str
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    bloom_filters: tuple[str, ...] = ()
    derived: Mapping[str, str] = field(default_factory=dict)
    compression: str = "snappy"

    @property
    def types(self) -> dict[str, str]:
        return dict(
            column.split(" ", 1) for column in re.split(r", (?=\w+ )", self.ddl)
        )

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def id_column(self) -> str:
        return self.columns[0]


_POINT_DDL = "series string, date date, data double"
_KEYS_DDL = ", ".join(f"{key} bigint" for key in DIMENSION_KEYS)
_YEARS_DDL = "start_year int, end_year int"

# CSV code lists.

REGISTRY = Table("datasets", "prefix string, prefix_desc string, prefix_long string")
AREA_LIST = Table(
    "area",
    "area_type_code int, area_code string, area_text string, state string, state_id string, area_fips_id string",
)
SEASONAL_LIST = Table("seasonal", "seasonal_code string, seasonal_text string")
MEASURE_LIST = Table("measure", "measure_code string, measure_text string")
SECTOR_LIST = Table("sector", "sector_code string, sector_text string")

# Dimensions.

DIM_SERIES = Table(
    "dim_series",
    "series_id bigint, series_code string, prefix string, prefix_long string, prefix_desc string,"
    " seasonal_code string, seasonal_desc string, area_code string, sector_code string, sector_text string,"
    " measure_code string, measure_text string",
)
DIM_AREA = Table("dim_area", f"area_id bigint, {AREA_LIST.ddl}, prefix string")
DIM_SECTOR = Table("dim_sector", f"sector_id bigint, {SECTOR_LIST.ddl}, prefix string")
DIM_MEASURE = Table(
    "dim_measure", f"measure_id bigint, {MEASURE_LIST.ddl}, prefix string"
)
DIM_DATE = Table(
    "dim_date", "date_id bigint, date_full date, year int, month int, month_name string"
)
DIMENSIONS = (DIM_SERIES, DIM_AREA, DIM_SECTOR, DIM_MEASURE, DIM_DATE)

# Fetching and staging.

REQUESTS = Table(
    "requests", f"prefix string, batch_id bigint, series array<string>, {_YEARS_DDL}"
)
RESPONSES = Table(
    "responses",
    f"response_id bigint, run_id bigint, {REQUESTS.ddl}, fetched_at timestamp, body string, error string",
)
WIDE_RESPONSES = Table(
    "wide_responses",
    "frame_id bigint, run_id bigint, prefix string, fetched_at timestamp, series array<string>,"
    " frame array<struct<date: date, cells: array<double>>>",
)
OBSERVATIONS = Table(
    "observations",
    f"obs_id bigint, run_id bigint, prefix string, {_POINT_DDL}, retrieval_date timestamp",
)
STAGING = Table(
    "staging",
    f"incubator_id bigint, prefix string, batch_id bigint, {_POINT_DDL}, retrieval_date timestamp, {_YEARS_DDL}",
)
RESPONSE_STAGING = Table(
    "response_staging",
    f"response_id bigint, point_no int, run_id bigint, prefix string, {_POINT_DDL}, retrieval_date timestamp",
)
SERVICE_STAGING = Table(
    "service_staging", f"service string, body_id bigint, point_no int, {_POINT_DDL}"
)
BACKFILL_REQUESTS = Table("backfill_requests", REQUESTS.ddl)
BACKFILL_STAGING = Table(
    "backfill_staging", f"prefix string, point_no int, {_POINT_DDL}, {_YEARS_DDL}"
)

# Dead letters and rejected records.

DEAD_LETTERS = Table(
    "dead_letters",
    f"response_id bigint, series string, run_id bigint, prefix string, batch_id bigint, {_YEARS_DDL},"
    " reason string, error string",
)
RESOLVED_DEAD_LETTERS = Table(
    "settled_letters",
    f"run_id bigint, response_id bigint, batch_id bigint, prefix string, series string, {_YEARS_DDL}",
)
REJECTED_POINTS = Table(
    "rejected_points",
    "run_id bigint, response_id bigint, point_no int, series string, raw_date string, raw_value string, reason string",
)
FAILED_BODIES = Table(
    "failed_bodies", "service string, body_id bigint, reason string, error string"
)
REJECTED_SERVICE_POINTS = Table(
    "rejected_service_points",
    "service string, body_id bigint, point_no int, series string, raw_date string, raw_value string, reason string",
)
REJECTED_CELLS = Table(
    "rejected_cells",
    f"frame_id bigint, line_no int, column_no int, prefix string, {_POINT_DDL}",
)
REJECTED_ROWS = Table(
    "rejected_rows", f"run_id bigint, row_id bigint, prefix string, {_POINT_DDL}"
)

# Facts and their history.

STORED_FACTS = Table(
    "stored_facts",
    f"fact_id bigint, prefix string, {_POINT_DDL}, {_KEYS_DDL}, retrieval_date timestamp",
)
FACT_COLUMNS = STORED_FACTS.columns

# Partition pruning covers dataset and date; data skipping uses the sort order for series_id and a Bloom filter
# for area_id. Sector, measure and date IDs have low cardinality, so Parquet dictionary filtering covers them.
FACT = Table(
    "fact",
    f"{STORED_FACTS.ddl}, year int",
    partition_by=("prefix", "year"),
    sort_by=("series_id", "date"),
    bloom_filters=("area_id",),
    derived={"year": "year(date)"},
    compression="zstd",
)
ARCHIVE = Table(
    "archive",
    f"archive_id bigint, {_POINT_DDL}, {_KEYS_DDL}, retrieval_date timestamp, archivedate timestamp, change_type string,"
    " run_id bigint",
    partition_by=("run_id",),
    compression="zstd",
)
FACT_CHANGES = Table(
    "fact_changes",
    f"{STORED_FACTS.ddl}, outcome string, old_prefix string, old_data double,"
    f" old_keys struct<{', '.join(f'{key}: bigint' for key in DIMENSION_KEYS)}>, slot bigint",
    compression="zstd",
)
REMOVED_FACTS = Table("removed_facts", f"{STORED_FACTS.ddl}, reason string")
JOURNAL = Table(
    "journal",
    f"{_POINT_DDL}, old_data double, is_new boolean, load_no int, run_time timestamp, null_safe boolean, run_id bigint",
    partition_by=("run_id",),
)
RETRACTED_ROWS = Table(
    "retracted_rows",
    f"retracted_run_id bigint, table_name string, row_id bigint, prefix string, {_POINT_DDL}, {_KEYS_DDL},"
    " retrieval_date timestamp, archivedate timestamp, change_type string, run_id bigint",
)

# Tables maintained by streaming jobs, and load summaries.


def _year_partitioned_table(name: str, ddl: str) -> Table:
    return Table(name, f"{ddl}, year int", partition_by=("year",), derived=FACT.derived)


LIVE_FACTS = _year_partitioned_table(
    "live_facts", f"{_POINT_DDL}, run_id bigint, obs_id bigint"
)
RESPONSE_FACTS = _year_partitioned_table(
    "response_facts",
    f"{_POINT_DDL}, run_id bigint, response_id bigint, point_no int, retrieval_date timestamp",
)
VINTAGES = _year_partitioned_table(
    "vintages", f"{_POINT_DDL}, run_id bigint, obs_id bigint, retrieval_date timestamp"
)
REVISION_LOG = _year_partitioned_table(
    "revision_log",
    "series string, date date, run_id bigint, previous_run_id bigint, old_data double, new_data double,"
    " retrieval_date timestamp, sign bigint",
)
HOURLY_COUNTS = Table(
    "hourly_counts",
    "prefix string, hour_start timestamp, n_rows bigint, n_withheld bigint, n_unusable bigint, n_unknown bigint",
)
LOAD_SKETCHES = Table(
    "load_sketches",
    "prefix string, run_id bigint, n_rows bigint, series_sketch binary, key_sketch binary",
)

# A snapshot is a folder with one `<name>.parquet` for each of these tables.

SNAPSHOT_TABLES = {
    table.name: table
    for table in (
        REGISTRY,
        Table(
            "code_lists",
            "prefix string, list_name string, code string, code_text string",
        ),
        Table("area_codes", f"prefix string, {AREA_LIST.ddl}"),
        OBSERVATIONS,
        RESPONSES,
        WIDE_RESPONSES,
        STORED_FACTS,
        Table("stored_series", DIM_SERIES.ddl),
        Table("stored_areas", DIM_AREA.ddl),
        Table("stored_sectors", DIM_SECTOR.ddl),
        Table("stored_measures", DIM_MEASURE.ddl),
        Table("stored_dates", DIM_DATE.ddl),
        Table("long_histories", f"fact_id bigint, {_POINT_DDL}"),
    )
}
