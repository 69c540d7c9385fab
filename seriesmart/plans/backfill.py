"""Backfill the full history of newly listed series, one year range at a time."""

from seriesmart.operators.catalogue import CodeLists, plan_requests
from seriesmart.plans.dimensions import append_new_members
from seriesmart.plans.extract import fetch_responses, set_aside, resolve_dead_letters
from seriesmart.plans.refresh import (
    check_already_loaded,
    prepare_warehouse,
    refresh_warehouse,
)
from seriesmart.runs import FIRST_YEAR, Run, YearRange
from seriesmart.schemas import BACKFILL_REQUESTS, BACKFILL_STAGING
from seriesmart.sources.fetching import Source
from seriesmart.sources.warehouse import Warehouse

BACKFILL_RUN_KEY = "backfill/run"
FETCH_WATERMARK_KEY = "backfill/fetched_up_to"


def backfill_history(
    warehouse: Warehouse, lists: CodeLists, source: Source, run: Run
) -> None:
    """Add new dimension members from the valid code lists and load the full history of the new series.

    Each year range is staged as it is fetched and all are merged at the end, so the fact table is rewritten
    only once. An interrupted backfill is resumed first, fetching only its remaining year ranges.
    """
    prepare_warehouse(warehouse)
    _finish_backfill(warehouse, source)
    if check_already_loaded(warehouse, run):
        return
    # Stored series are no longer detected as new, so save their requests in the same update.
    with warehouse.update() as update:
        new_members = append_new_members(update, lists)
        update.replace(
            BACKFILL_REQUESTS,
            plan_requests(new_members.series, *_get_year_windows(run)),
        )
        update.clear(BACKFILL_STAGING)
        update.mark(BACKFILL_RUN_KEY, run.to_json())
        update.mark(FETCH_WATERMARK_KEY, FIRST_YEAR - 1)
    _finish_backfill(warehouse, source)


def _get_year_windows(run: Run) -> list[YearRange]:
    return YearRange(FIRST_YEAR, run.today.year).windows()


def _finish_backfill(warehouse: Warehouse, source: Source) -> None:
    run_json = warehouse.mark(BACKFILL_RUN_KEY)
    if run_json is None:
        return
    run = Run.from_json(run_json)
    requests = warehouse.read(BACKFILL_REQUESTS)
    for window in _get_year_windows(run):
        if window.end > warehouse.mark(FETCH_WATERMARK_KEY):
            with warehouse.update() as update:
                window_requests = requests.filter(f"start_year = {window.start}")
                fetch_result = fetch_responses(
                    warehouse, source, window_requests, run, window
                )
                update.append(BACKFILL_STAGING, fetch_result.points)
                set_aside(update, fetch_result)
                resolve_dead_letters(update, window_requests, fetch_result)
                update.mark(FETCH_WATERMARK_KEY, window.end)
    refresh_warehouse(warehouse, warehouse.read(BACKFILL_STAGING), run, ["point_no"])
