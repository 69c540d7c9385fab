"""Load staged rows into the star schema in two separately committed steps.

`begin_load` compares the staged rows with the facts once and saves the change set, together with the
archive, the new dates and the quarantined rows. `finish_load` needs only that saved change set. It
rewrites the partitions in which an existing fact changes, and appends a file to insert-only partitions.
A load interrupted between the steps leaves the old facts readable and is completed by the next job that writes facts.
"""

import logging
from collections.abc import Sequence
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmart.operators import facts as merging
from seriesmart.operators.keys import (
    fill_missing_keys,
    series_keys,
    prune_series_dimension,
)
from seriesmart.operators.numbering import (
    SortColumns,
    block_sizes,
    slot_to_position,
    with_slots,
)
from seriesmart.operators.observations import (
    HAS_KEY,
    LACKS_KEY,
    RELEASE_ORDER,
    union_batches,
)
from seriesmart.operators.series_years import SeriesYears
from seriesmart.plans.dimensions import add_dates, read_dimensions
from seriesmart.runs import Run
from seriesmart.schemas import (
    ARCHIVE,
    DIM_DATE,
    DIMENSIONS,
    FACT,
    FACT_CHANGES,
    JOURNAL,
    REJECTED_ROWS,
    REMOVED_FACTS,
    SERIES_DATE_KEY,
)
from seriesmart.session import run_concurrently
from seriesmart.sources.files import materialize
from seriesmart.sources.warehouse import Update, Warehouse

log = logging.getLogger(__name__)

# Warehouse metadata keys used to track load progress.
LOADED_RUNS_KEY = "loaded_runs"
LOADED_SCOPES_KEY = "loaded_scopes"
ARCHIVED_RUNS_KEY = "archived_runs"
LEGACY_FACTS_KEY = "inherited_facts"
ROUNDED_WATERMARK_KEY = "rounded_up_to"
PENDING_MERGE_KEY = "pending_merge"
LAST_LOOKUP_STATE_KEY = "keys_looked_up_in"
JOURNAL_START_KEY = "journal_starts_at"

# An otherwise unchanged fact with a null dimension key changes only if the lookup resolves that key.
IS_CHANGE_CANDIDATE = f"{merging.NEEDS_REWRITE} OR {merging.HAS_NULL_KEY}"
IS_CHANGED = f"{merging.NEEDS_REWRITE} OR {merging.ALL_KEYS} IS DISTINCT FROM old_keys"


class ChangeSet(NamedTuple):
    """The saved changes with their `position` (new facts first) and the row count per outcome."""

    rows: DataFrame
    counts: dict[str, int]


def refresh_warehouse(
    warehouse: Warehouse,
    staged: DataFrame,
    run: Run,
    order_by: Sequence[str] = RELEASE_ORDER,
    null_safe: bool = False,
) -> None:
    """Archive the values that `staged` revises, extend the date dimension, resolve the keys and upsert the facts.

    `staged` has `prefix`, `series`, `date` and `data`; it is deduplicated to the last row per key by `order_by`.
    With `null_safe`, changes to or from null are archived too.
    """
    begin_load(warehouse, staged, run, order_by, null_safe)
    finish_load(warehouse)


def begin_load(
    warehouse: Warehouse,
    staged: DataFrame,
    run: Run,
    order_by: Sequence[str] = RELEASE_ORDER,
    null_safe: bool = False,
) -> None:
    """Run the first step of `refresh_warehouse`: write everything except the facts, unless the run is already loaded."""
    if check_already_loaded(warehouse, run):
        return
    prepare_warehouse(warehouse)
    should_archive = F.col("outcome").isin(*merging.archived_outcomes(null_safe))
    rejected_rows = staged.filter(LACKS_KEY).withColumns(
        {"run_id": F.lit(run.run_id), "row_id": F.col(order_by[-1])}
    )
    with warehouse.update() as update:
        series_years = SeriesYears.of(staged)
        compared = compare_candidate_facts(
            update, series_years, series_years.newest(staged, order_by)
        )
        if is_journal_enabled(warehouse):
            compared = materialize(compared)
            load_metadata = {
                "load_no": len(loaded_runs(warehouse)),
                "run_id": run.run_id,
                "run_time": run.time,
            }
            entries = compared.withColumns(
                {name: F.lit(value) for name, value in load_metadata.items()}
            )
            entries = entries.withColumns(
                {"is_new": F.expr("outcome = 'new'"), "null_safe": F.lit(null_safe)}
            )
            update.append(JOURNAL, entries.filter("outcome <> 'not_fetched'"))
        if run.scope:
            update.mark(
                LOADED_SCOPES_KEY,
                [*warehouse.mark(LOADED_SCOPES_KEY, []), [run.run_id, run.scope]],
            )
        keyed = resolve_candidates(
            update, compared.filter(IS_CHANGE_CANDIDATE), staged, rejected_rows
        )
        keyed = keyed.withColumn(
            "retrieval_date", F.coalesce("retrieval_date", F.lit(run.time))
        )
        # Order the rows to archive directly after the new rows so that one sort assigns ids to both.
        changes = save_changes(update, keyed, [~should_archive], [run.run_id])
        n_archived = sum(
            changes.counts[outcome] for outcome in merging.archived_outcomes(null_safe)
        )
        if n_archived and run.run_id not in warehouse.mark(ARCHIVED_RUNS_KEY, []):
            last_id = warehouse.last_id(ARCHIVE)
            archive_id = F.col("position") + (last_id - changes.counts["new"])
            revisions = merging.detect_revisions(changes.rows, null_safe).withColumn(
                "archive_id", archive_id
            )
            update.append(ARCHIVE, merging.archive_revisions(revisions, run))
            update.set_last_id(ARCHIVE, last_id + n_archived)


def finish_load(warehouse: Warehouse) -> None:
    """Merge the pending change set, if any, into the fact table.

    The first load into a legacy table rewrites it in full, deduplicated by key and partitioned. Rows with a null
    series or date are moved to the removed facts table.
    """
    pending_merge = warehouse.mark(PENDING_MERGE_KEY)
    if pending_merge is None:
        return
    new_id = (
        slot_to_position(dict(pending_merge["block_sizes"]))
        + pending_merge["last_fact_id"]
    )
    changes = warehouse.read(FACT_CHANGES).withColumn(
        "fact_id", F.coalesce("fact_id", new_id)
    )
    facts = warehouse.read(FACT)
    with warehouse.update() as update:
        if has_legacy_facts(warehouse):
            run_concurrently(
                warehouse.spark,
                partial(
                    update.replace,
                    FACT,
                    merging.upsert_fact(facts, changes, inherited=True),
                ),
                partial(update.append, REMOVED_FACTS, merging.keyless_facts(facts)),
            )
            update.mark(LEGACY_FACTS_KEY, False)
        elif pending_merge["block_sizes"]:
            merged = merging.upsert_fact(
                facts.filter(build_partition_filter(pending_merge["folders"])), changes
            )
            update.replace_partitions(FACT, merged, pending_merge["folders"])
        update.mark(PENDING_MERGE_KEY, None)


def loaded_runs(warehouse: Warehouse) -> list[int]:
    """Return the ids of the runs whose changes have been saved."""
    return warehouse.mark(LOADED_RUNS_KEY, [])


def has_legacy_facts(warehouse: Warehouse) -> bool:
    """Return whether the facts are still as a legacy system wrote them, possibly with duplicate or null keys."""
    return warehouse.is_adopted(FACT) or warehouse.mark(LEGACY_FACTS_KEY, False)


def is_journal_enabled(warehouse: Warehouse) -> bool:
    return warehouse.mark(JOURNAL_START_KEY) is not None


def is_loaded(warehouse: Warehouse, run: Run) -> bool:
    """Return whether the run's changes have been saved, checking only its scope if it has one."""
    if run.scope:
        return [run.run_id, run.scope] in warehouse.mark(LOADED_SCOPES_KEY, [])
    return run.run_id in loaded_runs(warehouse)


def check_already_loaded(warehouse: Warehouse, run: Run) -> bool:
    """Return `is_loaded`, logging a warning if true in case the run id was reused by mistake."""
    already_loaded = is_loaded(warehouse, run)
    if already_loaded:
        log.warning("run %d is loaded already, so it is skipped", run.run_id)
    return already_loaded


def prepare_warehouse(warehouse: Warehouse) -> None:
    """Create any missing star schema tables and complete any interrupted load."""
    warehouse.ensure_tables(*DIMENSIONS, FACT, ARCHIVE)
    finish_load(warehouse)


def resolve_candidates(
    update: Update, candidates: DataFrame, staged: DataFrame, rejected_rows: DataFrame
) -> DataFrame:
    """Materialize the change candidates and fill in their missing dimension keys.

    Rejected rows are quarantined and staged dates are added to the date dimension concurrently. An initial load may
    need keys for any series, so it also builds the full lookup concurrently. Later loads look up only the keys they need.
    """
    warehouse = update.warehouse
    dimensions = read_dimensions(update.warehouse)
    is_initial_load = has_legacy_facts(warehouse) or not warehouse.has_rows(FACT)
    materialized, key_lookup, new_dates, _ = run_concurrently(
        warehouse.spark,
        partial(materialize, candidates),
        lambda: series_keys(dimensions, dimensions.series) if is_initial_load else None,
        partial(add_dates, update, staged.filter(HAS_KEY)),
        partial(update.append, REJECTED_ROWS, rejected_rows),
    )
    if key_lookup is None:
        key_lookup = series_keys(
            dimensions, prune_series_dimension(dimensions.series, materialized)
        )
    return fill_missing_keys(
        materialized, key_lookup, dimensions.date.unionByName(new_dates)
    )


def save_changes(
    update: Update, keyed: DataFrame, order_by: SortColumns, run_ids: Sequence[int]
) -> ChangeSet:
    """Save the changed facts and the metadata that `finish_load` needs to merge them.

    New facts sort before existing ones; each group is ordered by `order_by`, series and date.
    """
    sort_columns = [F.expr("outcome <> 'new'"), *order_by, *SERIES_DATE_KEY]
    changes = update.replace(
        FACT_CHANGES, with_slots(keyed.filter(IS_CHANGED), sort_columns)
    )
    sizes, partition_counts, last_fact_id = run_concurrently(
        update.warehouse.spark,
        partial(block_sizes, changes),
        merging.count_outcomes(
            changes.withColumn("prefix", F.col("old_prefix"))
        ).collect,
        partial(update.warehouse.last_id, FACT),
    )
    counts = {
        outcome: sum(row[f"n_{outcome}"] for row in partition_counts)
        for outcome in merging.OUTCOMES
    }
    existing_count_columns = [
        f"n_{outcome}" for outcome in merging.OUTCOMES if outcome != "new"
    ]
    partitions = [
        (row.prefix, row.year)
        for row in partition_counts
        if any(row[name] for name in existing_count_columns)
    ]
    summary = ", ".join(
        f"{counts[outcome]} {outcome}" for outcome in ("new", *merging.CHANGED_OUTCOMES)
    )
    log.info(
        "runs %s rewrite %d fact folders: %s", list(run_ids), len(partitions), summary
    )
    update.mark(
        PENDING_MERGE_KEY,
        {
            "folders": partitions,
            "block_sizes": list(sizes.items()),
            "last_fact_id": last_fact_id,
        },
    )
    update.mark(LOADED_RUNS_KEY, [*loaded_runs(update.warehouse), *run_ids])
    update.set_last_id(FACT, last_fact_id + counts["new"])
    return ChangeSet(changes.withColumn("position", slot_to_position(sizes)), counts)


def compare_candidate_facts(
    update: Update,
    series_years: SeriesYears,
    latest_staged: DataFrame,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Run `compare_with_staged` on the latest staged row per key and the facts that this load can change."""
    warehouse = update.warehouse
    dimension_state = [
        warehouse.folders(table) for table in DIMENSIONS if table is not DIM_DATE
    ]
    facts = _read_candidate_facts(
        warehouse,
        series_years,
        has_new_members=dimension_state != warehouse.mark(LAST_LOOKUP_STATE_KEY),
    )
    update.mark(LAST_LOOKUP_STATE_KEY, dimension_state)
    return merging.compare_with_staged(
        facts,
        latest_staged,
        passthrough_columns,
        warehouse.mark(ROUNDED_WATERMARK_KEY),
        by_year=True,
    )


def _read_candidate_facts(
    warehouse: Warehouse, series_years: SeriesYears, has_new_members: bool
) -> DataFrame:
    """Read the current facts that a load can change: those it may restate, and those with a null key it may resolve.

    Partitions are pruned to the staged years; others are scanned only if a code dimension has grown since the last
    load. The staged code range and the null checks prune by Parquet statistics, so other datasets are skipped
    without assuming that a row's prefix matches its series. Rows are then filtered to the staged series and years
    before the shuffle. For legacy facts, potential duplicates are included too.
    """
    facts = warehouse.read(FACT)
    if has_legacy_facts(warehouse):
        return merging.current_facts_in_scope(facts, series_years)
    facts = facts.withColumn("n_copies", F.lit(1))
    if not warehouse.has_rows(FACT):
        return facts
    return union_batches(
        facts.filter(merging.HAS_NULL_KEY).filter(
            F.lit(has_new_members) | F.col("year").isin(series_years.years)
        ),
        series_years.pick(facts.filter(f"NOT {merging.HAS_NULL_KEY}")),
    )


def build_partition_filter(partitions: Sequence[tuple[str, int]]) -> Column:
    """Build a filter that matches the given (prefix, year) partitions of the fact table."""
    years_by_prefix: dict[str, list[int]] = {}
    for prefix, year in partitions:
        years_by_prefix.setdefault(prefix, []).append(year)
    predicates = (
        (F.col("prefix") == prefix) & F.col("year").isin(years)
        for prefix, years in years_by_prefix.items()
    )
    return reduce(or_, predicates, F.lit(False))
