"""Read and write CSV code lists, stored as a dataset registry and one folder per dataset.

    prefix.csv
    <prefix>/area_codes.csv
    <prefix>/seasonal_codes.csv
    <prefix>/measure_codes.csv
    <prefix>/sector_codes.csv      (optional)

File names are case-insensitive. A large code list may be a folder of part files under the same name.
Large files are split across tasks unless they contain multiline fields.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.operators.catalogue import CODE_COLUMNS, REQUIRED_LISTS, CodeLists
from seriesmart.operators.observations import union_batches
from seriesmart.schemas import (
    AREA_LIST,
    MEASURE_LIST,
    REGISTRY,
    SEASONAL_LIST,
    SECTOR_LIST,
    Table,
)
from seriesmart.session import run_concurrently
from seriesmart.sources import files
from seriesmart.sources.warehouse import empty_table

log = logging.getLogger(__name__)

REGISTRY_FILE = "prefix.csv"
LISTS = (AREA_LIST, SEASONAL_LIST, MEASURE_LIST, SECTOR_LIST)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Unquoted empty fields are read as null. Setting nullValue to a Unicode noncharacter prevents Spark
# from also reading quoted empty strings as null.
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "nullValue": "\uffff",
}

_FIELD_PATTERN = '(?:(?:"[^"]*+")++|[^",]*+)'
_COMPLETE_RECORD_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


class MissingListsError(FileNotFoundError):
    """Raised when required code lists are missing. `missing` holds all of their relative paths."""

    def __init__(self, missing: Sequence[str]) -> None:
        super().__init__(f"missing code lists: {', '.join(missing)}")
        self.missing = list(missing)


def read_code_lists(
    spark: SparkSession,
    folder: str,
    prefixes: str | Sequence[str] | None = None,
    strict: bool = True,
) -> CodeLists:
    """Read the valid code lists for the given datasets, defaulting to all registered datasets.

    The files are read eagerly and only once, so an invalid header fails before a job writes anything.
    All missing required lists are reported in a single error. If `strict` is false, a warning is logged
    instead and the affected datasets produce no series.
    """
    if prefixes is None:
        registry = scan_registry(spark, folder)
        prefixes = registered_prefixes(registry)
    else:
        prefixes = [prefixes] if isinstance(prefixes, str) else sorted(set(prefixes))
        prefixes_df = spark.range(1).select(
            F.explode(F.lit(prefixes).cast("array<string>")).alias("prefix")
        )
        registry = union_batches(prefixes_df, empty_table(spark, REGISTRY))
    paths_by_list = find_lists(spark, folder, prefixes)
    missing = [
        f"{prefix}/{name}_codes.csv"
        for prefix in prefixes
        for name in REQUIRED_LISTS
        if prefix not in paths_by_list[name]
    ]
    if missing and strict:
        raise MissingListsError(missing)
    if missing:
        log.warning(
            "missing code lists, whose datasets get no series: %s", ", ".join(missing)
        )
    scans = [
        scan_code_list(spark, table, list(paths_by_list[table.name].values()))
        .withColumnsRenamed(
            {f"{table.name}_code": "code", f"{table.name}_text": "label"}
        )
        .withColumn("list_name", F.lit(table.name))
        for table in LISTS
    ]
    code_lists = CodeLists(
        registry, union_batches(*scans).select(*CODE_COLUMNS)
    ).usable()
    return CodeLists(registry, files.materialize(code_lists.codes.hint("rebalance")))


def scan_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from the registry file."""
    path = _paths_by_lowercase_name(spark, folder).get(REGISTRY_FILE)
    if path is None:
        raise MissingListsError([REGISTRY_FILE])
    return (
        spark.read.schema(REGISTRY.ddl)
        .options(**_CSV_READ_OPTIONS)
        .csv(path, multiLine=True)
    )


def registered_prefixes(registry: DataFrame) -> list[str]:
    """Return the sorted, distinct prefixes that identify the dataset folders."""
    return sorted(registry.agg(F.collect_set("prefix")).first()[0])


def find_lists(
    spark: SparkSession, folder: str, prefixes: Sequence[str]
) -> dict[str, dict[str, str]]:
    """Return the paths of existing code lists, keyed by list name and then by prefix."""
    paths_by_list: dict[str, dict[str, str]] = {table.name: {} for table in LISTS}
    for name in files.list_names(spark, folder):
        prefix = files.unescape_partition_value(name)
        if prefix in prefixes:
            paths = _paths_by_lowercase_name(spark, f"{folder}/{name}")
            for list_name, paths_by_prefix in paths_by_list.items():
                if path := paths.get(f"{list_name}_codes.csv"):
                    paths_by_prefix[prefix] = path
    return paths_by_list


def scan_code_list(spark: SparkSession, table: Table, paths: list[str]) -> DataFrame:
    """Read one type of code list across datasets in one scan. Codes stay strings to preserve leading zeros."""
    if not paths:
        return empty_table(spark, table).selectExpr("*", "string(NULL) AS prefix")
    splittable_paths = _find_splittable_paths(spark, paths)
    whole_file_paths = [path for path in paths if path not in splittable_paths]
    scans = (
        spark.read.schema(table.ddl)
        .options(**_CSV_READ_OPTIONS)
        .csv(scan_paths, multiLine=multi_line)
        for scan_paths, multi_line in (
            (splittable_paths, False),
            (whole_file_paths, True),
        )
        if scan_paths
    )
    return union_batches(*(tag_prefix(scan, table) for scan in scans))


def _find_splittable_paths(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return the paths that exceed the maximum partition size and have one complete record per line."""
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    large_paths = [
        path for path in paths if files.size(spark, path) > max_partition_bytes
    ]
    return [
        path
        for path in large_paths
        if spark.read.text(path)
        .filter(~F.col("value").rlike(_COMPLETE_RECORD_PATTERN))
        .isEmpty()
    ]


def tag_prefix(df: DataFrame, table: Table) -> DataFrame:
    """Add a `prefix` column derived from the dataset folder in each record's source file path."""
    pattern = rf"(?i)/([^/]+)/{table.name}_codes\.csv(?:/[^/]+)?$"
    folder_name = F.regexp_extract("_metadata.file_path", pattern, 1)
    # The name is escaped twice: as part of a URI, and as a folder name.
    for _ in range(2):
        folder_name = F.url_decode(F.regexp_replace(folder_name, r"\+", "%2B"))
    return df.withColumn(
        "prefix", F.regexp_replace(folder_name, f"^{files.DEFAULT_PARTITION_NAME}$", "")
    )


def write_code_lists(
    code_lists: CodeLists, folder: str, capitalised: Sequence[Table] = ()
) -> None:
    """Export code lists to a new or empty folder so that every value round-trips exactly.

    Lists in `capitalised` get title-case file names, such as `Measure_Codes.csv`.
    """
    spark = code_lists.codes.sparkSession
    temp_dir = f"{folder}/_drafts"

    def write_registry() -> None:
        registry = code_lists.registry.select(*REGISTRY.columns).hint("rebalance")
        registry.write.options(**_CSV_OPTIONS).csv(f"{temp_dir}/registry")
        _move_output(spark, f"{temp_dir}/registry", f"{folder}/{REGISTRY_FILE}")

    def write_code_list(table: Table) -> None:
        records = code_lists.codes.filter(f"list_name = '{table.name}'")
        records = records.withColumnsRenamed(
            {"code": f"{table.name}_code", "label": f"{table.name}_text"}
        )
        records = records.select("prefix", *table.columns).hint("rebalance", "prefix")
        records.write.partitionBy("prefix").options(**_CSV_OPTIONS).csv(
            f"{temp_dir}/{table.name}"
        )
        stem = (
            f"{table.name}_codes".title()
            if table in capitalised
            else f"{table.name}_codes"
        )
        for name in files.list_names(spark, f"{temp_dir}/{table.name}"):
            if name.startswith("prefix="):
                # Spark's partition escaping leaves dots unchanged, so escape them to prevent path traversal.
                escaped_prefix = name.removeprefix("prefix=").replace(".", "%2E")
                _move_output(
                    spark,
                    f"{temp_dir}/{table.name}/{name}",
                    f"{folder}/{escaped_prefix}/{stem}.csv",
                )

    run_concurrently(
        spark, write_registry, *(partial(write_code_list, table) for table in LISTS)
    )


def _move_output(spark: SparkSession, output_dir: str, target: str) -> None:
    part_files = [
        name for name in files.list_names(spark, output_dir) if name.startswith("part-")
    ]
    files.move(
        spark,
        f"{output_dir}/{part_files[0]}" if len(part_files) == 1 else output_dir,
        target,
    )


def _paths_by_lowercase_name(spark: SparkSession, folder: str) -> dict[str, str]:
    return {
        name.lower(): f"{folder}/{name}" for name in files.list_names(spark, folder)
    }
