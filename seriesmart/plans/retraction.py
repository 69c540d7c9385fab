"""Roll back a faulty release, regardless of what has been loaded since.

The archive cannot show what a later run would have done without the faulty one, because a run that reloads
an unchanged value writes no archive row. Retraction therefore requires the journal, which records every staged key.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.operators.facts import exclude_keys
from seriesmart.operators.joins import repartition_by_row_count, bloom_prefilter
from seriesmart.operators.numbering import assign_surrogate_keys
from seriesmart.operators.observations import union_batches
from seriesmart.operators.series_years import (
    SERIES_YEAR_COLUMNS,
    YEARLY_JOIN_KEY,
    join_by_year,
    with_year,
)
from seriesmart.plans.refresh import (
    JOURNAL_START_KEY,
    finish_load,
    build_partition_filter,
    loaded_runs,
)
from seriesmart.schemas import (
    ARCHIVE,
    DIMENSION_KEYS,
    FACT,
    FACT_COLUMNS,
    JOURNAL,
    RETRACTED_ROWS,
    SERIES_DATE_KEY,
)
from seriesmart.session import run_concurrently
from seriesmart.sources.files import materialize
from seriesmart.sources.warehouse import Update, Warehouse

RETRACTED_RUNS_KEY = "retracted_runs"


def enable_journal(warehouse: Warehouse) -> None:
    """Enable journaling of staged rows so that subsequent loads can be retracted."""
    if warehouse.mark(JOURNAL_START_KEY) is None:
        with warehouse.update() as update:
            update.mark(JOURNAL_START_KEY, len(loaded_runs(warehouse)))


def retract_run(warehouse: Warehouse, run_id: int) -> None:
    """Restore the fact and archive tables to the values they would hold if the run had never been loaded.

    Only keys that the run staged change. Facts loaded by this run alone are deleted, the others keep their ids, and
    the dimensions are unchanged. Deleted or replaced rows are written to `retracted_rows`. The run stays marked as
    loaded, so replaying it or retracting it again is a no-op.
    """
    previously_retracted = warehouse.mark(RETRACTED_RUNS_KEY, [])
    loaded_run_ids = loaded_runs(warehouse)
    if run_id in previously_retracted:
        return
    if run_id not in loaded_run_ids or loaded_run_ids.index(run_id) < warehouse.mark(
        JOURNAL_START_KEY, len(loaded_run_ids)
    ):
        raise ValueError(
            f"run {run_id} was not loaded while the warehouse kept a journal"
        )
    finish_load(warehouse)
    with warehouse.update() as update:
        run_entries = warehouse.read(JOURNAL).filter(F.col("run_id") == run_id)
        years, min_series, max_series = run_entries.agg(
            F.collect_set(F.year("date")), F.min("series"), F.max("series")
        ).first()
        in_scope = F.col("series").between(min_series, max_series) & F.col("year").isin(
            years
        )
        journal = with_year(warehouse.read(JOURNAL)).filter(in_scope)
        retracted_run_ids = [*previously_retracted, run_id]
        # A key needs no rollback if every retracted run left its stored value unchanged.
        changed_entries = journal.filter(
            F.col("run_id").isin(retracted_run_ids)
        ).filter("is_new OR data IS DISTINCT FROM old_data")
        entries = bloom_prefilter(journal, changed_entries, SERIES_DATE_KEY)
        affected_keys = _get_affected_keys(
            repartition_by_row_count(entries, entries.count(), SERIES_YEAR_COLUMNS),
            run_id,
            retracted_run_ids,
        )
        candidate_facts = bloom_prefilter(
            warehouse.read(FACT).filter(in_scope), changed_entries, SERIES_DATE_KEY
        )
        facts = materialize(join_by_year(candidate_facts, affected_keys))
        removed_batches = run_concurrently(
            warehouse.spark,
            partial(_restore_facts, update, facts),
            partial(_correct_archive, update, facts, run_id),
        )
        update.append(
            RETRACTED_ROWS,
            union_batches(*removed_batches).withColumn(
                "retracted_run_id", F.lit(run_id)
            ),
        )
        update.mark(RETRACTED_RUNS_KEY, retracted_run_ids)


def _get_affected_keys(
    journal: DataFrame, run_id: int, retracted_run_ids: list[int]
) -> DataFrame:
    """Return the keys the run changed, with their prior state (`before`, null if none) and the `next` load's entry."""
    entry = F.struct(
        "load_no", "run_id", "run_time", "null_safe", "data", "old_data", "is_new"
    )
    histories = journal.groupBy(*YEARLY_JOIN_KEY).agg(
        F.sort_array(F.collect_list(entry)).alias("trail")
    )
    is_not_retracted = f"entry.run_id NOT IN ({', '.join(map(str, retracted_run_ids))})"
    return (
        histories.withColumn(
            "own",
            F.expr(
                f"try_element_at(filter(trail, entry -> entry.run_id = {run_id}), -1)"
            ),
        )
        .filter("own IS NOT NULL")
        .selectExpr(
            "*",
            f"try_element_at(filter(trail, entry -> entry.load_no < own.load_no AND {is_not_retracted}), -1) AS previous",
            f"try_element_at(filter(trail, entry -> entry.load_no > own.load_no AND {is_not_retracted}), 1) AS next",
        )
        .selectExpr(
            *YEARLY_JOIN_KEY,
            "own.data AS own_data",
            "next",
            """CASE WHEN previous IS NOT NULL THEN named_struct('data', previous.data)
                    WHEN NOT trail[0].is_new THEN named_struct('data', trail[0].old_data) END AS before""",
        )
        .filter("before IS NULL OR before.data IS DISTINCT FROM own_data")
    )


def _restore_facts(update: Update, facts: DataFrame) -> DataFrame:
    """Roll back the facts that no later load restated, and return their pre-rollback rows."""
    facts_to_revert = facts.filter("next IS NULL")
    if partitions := facts_to_revert.select("prefix", "year").distinct().collect():
        unaffected_facts = exclude_keys(
            update.warehouse.read(FACT).filter(build_partition_filter(partitions)),
            facts_to_revert,
        )
        restored_facts = facts_to_revert.filter("before IS NOT NULL").withColumn(
            "data", F.col("before.data")
        )
        update.replace_partitions(
            FACT,
            unaffected_facts.union(restored_facts.select(*FACT_COLUMNS)),
            partitions,
        )
    return facts_to_revert.selectExpr(
        *FACT_COLUMNS, "'fact' AS table_name", "fact_id AS row_id"
    )


def _correct_archive(update: Update, facts: DataFrame, run_id: int) -> DataFrame:
    """Delete the run's archive rows, recompute the next load's from the prior values, and return the removed rows."""
    warehouse = update.warehouse
    join_key = [*SERIES_DATE_KEY, "run_id"]
    restated_facts = facts.filter("next IS NOT NULL").withColumn(
        "run_id", F.col("next.run_id")
    )
    affected_run_ids = [run_id, *restated_facts.agg(F.collect_set("run_id")).first()[0]]
    should_archive = "if(next.null_safe, before.data IS DISTINCT FROM next.data, before.data <> next.data)"
    rows_to_archive = restated_facts.filter(
        f"before IS NOT NULL AND {should_archive}"
    ).selectExpr(
        *join_key,
        *DIMENSION_KEYS,
        "before.data",
        "retrieval_date",
        "next.run_time AS archivedate",
        """CASE WHEN next.data IS NULL THEN 'withdrawn' WHEN before.data IS NULL THEN 'filled'
                ELSE 'revised' END AS change_type""",
    )
    new_rows, last_id = assign_surrogate_keys(
        rows_to_archive,
        "archive_id",
        ["run_id", *SERIES_DATE_KEY],
        warehouse.last_id(ARCHIVE),
    )
    archive = warehouse.read(ARCHIVE).filter(F.col("run_id").isin(affected_run_ids))
    run_rows = archive.filter(F.col("run_id") == run_id)
    later_rows = archive.filter(F.col("run_id") != run_id)
    update.replace_partitions(
        ARCHIVE,
        later_rows.join(restated_facts, join_key, "left_anti").unionByName(new_rows),
        zip(affected_run_ids),
    )
    update.set_last_id(ARCHIVE, last_id)
    removed_rows = run_rows.unionByName(
        later_rows.join(restated_facts, join_key, "left_semi")
    )
    return removed_rows.selectExpr(
        "*", "'archive' AS table_name", "archive_id AS row_id"
    )
