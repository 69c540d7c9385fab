"""End-to-end load: fetch datasets for a year range and merge them into the fact table."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from seriesmart.plans.dimensions import load_code_lists
from seriesmart.plans.extract import extract_to_staging, stage_wide_frames, staged_run
from seriesmart.plans.refresh import (
    finish_load,
    is_loaded,
    check_already_loaded,
    refresh_warehouse,
)
from seriesmart.runs import Run, YearRange
from seriesmart.schemas import STAGING
from seriesmart.session import run_concurrently
from seriesmart.sources.code_lists import read_code_lists
from seriesmart.sources.fetching import Source
from seriesmart.sources.files import scratch_scope
from seriesmart.sources.warehouse import Warehouse


@scratch_scope()
def load_dataset(
    warehouse: Warehouse,
    lists_folder: str,
    source: Source,
    run: Run,
    prefixes: str | Sequence[str],
    start_year: int | None = None,
    end_year: int | None = None,
    null_safe: bool = False,
    strict: bool = True,
) -> None:
    """Fetch and merge one or more datasets, by default for the previous and current year.

    The load is idempotent, but the same run can be reused for other datasets or years.
    """
    years = YearRange.permitted(run.today, start_year, end_year)
    datasets = [prefixes] if isinstance(prefixes, str) else sorted(set(prefixes))
    run = replace(run, scope=f"{datasets} from {years.start} to {years.end}")
    lists = read_code_lists(warehouse.spark, lists_folder, prefixes, strict)
    merge_staging(warehouse, null_safe)
    if not check_already_loaded(warehouse, run):
        extract_to_staging(warehouse, lists, source, run, years)
        merge_staging(warehouse, null_safe)


def load_wide_frames(
    warehouse: Warehouse, frames: DataFrame, run: Run, null_safe: bool = False
) -> None:
    """Stage wide-format responses (one column per series) and merge them into the fact table.

    The last cell for each key is kept, even if its value is null. Use `wide.as_frames` to convert a single wide
    DataFrame to this format. To load several tables of frames in one run, use a different run `scope` for each.
    """
    run = replace(run, scope=run.scope or "frames")
    merge_staging(warehouse, null_safe)
    if not check_already_loaded(warehouse, run):
        stage_wide_frames(warehouse, frames, run)
        merge_staging(warehouse, null_safe)


@scratch_scope()
def bootstrap_warehouse(
    warehouse: Warehouse,
    lists_folder: str,
    source: Source,
    run: Run,
    strict: bool = True,
) -> None:
    """Run the initial load: build the dimensions and load the default years of every registered dataset.

    Only the merge depends on the dimensions, so they are built concurrently with the extract.
    """
    lists = read_code_lists(warehouse.spark, lists_folder, strict=strict)
    merge_staging(warehouse)
    if not check_already_loaded(warehouse, run):
        run_concurrently(
            warehouse.spark,
            partial(load_code_lists, warehouse, lists),
            partial(extract_to_staging, warehouse, lists, source, run),
        )
        merge_staging(warehouse)


def merge_staging(warehouse: Warehouse, null_safe: bool = False) -> None:
    """Merge the staging table into the fact table, unless its run is already loaded.

    Loads also call this first, so rows staged by an interrupted run are merged before staging is overwritten.
    """
    finish_load(warehouse)
    if (run := staged_run(warehouse)) and not is_loaded(warehouse, run):
        refresh_warehouse(
            warehouse, warehouse.read(STAGING), run, ["incubator_id"], null_safe
        )
