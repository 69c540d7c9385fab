"""Replay multiple releases in a single pass, with the same result as loading them sequentially."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmart.functions.evaluation import evaluate_once
from seriesmart.operators.facts import is_rounded
from seriesmart.operators.numbering import assign_surrogate_keys
from seriesmart.operators.observations import LACKS_KEY, vintages
from seriesmart.operators.series_years import YEARLY_JOIN_KEY, SeriesYears
from seriesmart.plans import refresh
from seriesmart.schemas import ARCHIVE, DIMENSION_KEYS, JOURNAL, SERIES_DATE_KEY
from seriesmart.session import run_concurrently
from seriesmart.sources.files import materialize
from seriesmart.sources.warehouse import Update, Warehouse

LAST_REPLAYED_RUN_KEY = "last_replayed_run"

# Pairs each entry in a key's value history (`trail`) with the previous value.
_STEPS_EXPR = """
    transform(trail, (step, i) -> named_struct(
        'run_id', step.run_id, 'is_first', i = 0, 'before', if(i = 0, old_data, trail[i - 1].data), 'after', step.data))
"""
_IS_REVISION_EXPR = "step.before <> step.after AND NOT (step.is_first AND {rounded} AND step.before = double(float(step.after)))"
_SUPERSEDED_EXPR = "transform(filter({steps}, step -> {revises}), step -> struct(step.run_id run_id, step.before before))"


def replay_runs(warehouse: Warehouse, observations: DataFrame) -> None:
    """Apply the runs in `observations` that aren't loaded yet, in run id order.

    A run's timestamp is its latest `retrieval_date`. The facts are read and written once regardless of the number
    of runs: each key carries its value history, one entry per run, from which the archive is derived.
    Only the ids of new dates differ from sequential loads, because they are assigned across all the runs.

    Raises `ValueError` if a pending run is older than an already applied run, whose values it would overwrite.
    """
    refresh.prepare_warehouse(warehouse)
    loaded_run_ids = refresh.loaded_runs(warehouse)
    micros_by_run = dict(
        observations.groupBy("run_id")
        .agg(F.unix_micros(F.max("retrieval_date")))
        .collect()
    )
    run_ids = sorted(set(micros_by_run) - set(loaded_run_ids))
    if not run_ids:
        return
    latest_run_id = max(
        [
            warehouse.mark(LAST_REPLAYED_RUN_KEY, run_ids[0]),
            *set(micros_by_run) & set(loaded_run_ids),
        ]
    )
    if late_run_ids := [run_id for run_id in run_ids if run_id < latest_run_id]:
        raise ValueError(
            f"runs {late_run_ids} are older than run {latest_run_id}, which is loaded; leave them out to go on"
        )
    pending_rows = observations.filter(F.col("run_id").isin(run_ids))
    time_of = _build_run_time_map(micros_by_run)
    is_revision = _IS_REVISION_EXPR.format(
        rounded=is_rounded(warehouse.mark(refresh.ROUNDED_WATERMARK_KEY))
    )
    with warehouse.update() as update:
        series_years = SeriesYears.of(pending_rows)
        compared = refresh.compare_candidate_facts(
            update,
            series_years,
            _collect_run_histories(series_years.collapse(pending_rows, vintages)),
            ["trail", "first_run"],
        )
        if refresh.is_journal_enabled(warehouse):
            compared = materialize(compared)
            update.append(
                JOURNAL,
                _build_journal_entries(compared, [*loaded_run_ids, *run_ids], time_of),
            )
        rejected_rows = pending_rows.filter(LACKS_KEY).withColumnRenamed(
            "obs_id", "row_id"
        )
        candidates = (
            compared.withColumn(
                "superseded",
                evaluate_once(
                    _SUPERSEDED_EXPR.format(steps=_STEPS_EXPR, revises=is_revision)
                ),
            )
            .filter(f"{refresh.IS_CHANGE_CANDIDATE} OR size(superseded) > 0")
            .withColumn(
                "retrieval_date",
                F.coalesce("retrieval_date", time_of[F.col("first_run")]),
            )
            .drop("trail")
        )
        keyed = refresh.resolve_candidates(
            update, candidates, pending_rows, rejected_rows
        )
        update.mark(LAST_REPLAYED_RUN_KEY, run_ids[-1])
        run_concurrently(
            warehouse.spark,
            partial(refresh.save_changes, update, keyed, ["first_run"], run_ids),
            partial(_archive_superseded_values, update, keyed, time_of, run_ids[0]),
        )
    refresh.finish_load(warehouse)


def _build_run_time_map(micros_by_run: Mapping[int, int]) -> Column:
    entries = (
        f"{run_id}L, timestamp_micros({micros}L)"
        for run_id, micros in micros_by_run.items()
    )
    return F.expr(f"map({', '.join(entries)})")


def _collect_run_histories(vintage_rows: DataFrame) -> DataFrame:
    return vintage_rows.groupBy(*YEARLY_JOIN_KEY).agg(
        F.sort_array(F.collect_list(F.struct("run_id", "data"))).alias("trail"),
        F.min("run_id").alias("first_run"),
        F.min_by("prefix", "run_id").alias("prefix"),
        F.max_by("data", "run_id").alias("data"),
    )


def _build_journal_entries(
    compared: DataFrame, all_run_ids: list[int], time_of: Column
) -> DataFrame:
    steps = compared.selectExpr(*SERIES_DATE_KEY, "outcome", f"inline({_STEPS_EXPR})")
    return steps.withColumnsRenamed(
        {"after": "data", "before": "old_data"}
    ).withColumns(
        {
            "is_new": F.expr("is_first AND outcome = 'new'"),
            "load_no": F.array_position(
                F.lit(all_run_ids).cast("array<long>"), F.col("run_id")
            )
            - 1,
            "run_time": time_of[F.col("run_id")],
            "null_safe": F.lit(False),
        }
    )


def _archive_superseded_values(
    update: Update, keyed: DataFrame, time_of: Column, first_run: int
) -> None:
    # The first run archives a fact before resolving its missing dimension keys; later runs see the resolved keys.
    key_exprs = [
        f"if(run_id = {first_run}L, old_keys.{key}, {key}) AS {key}"
        for key in DIMENSION_KEYS
    ]
    archive_rows = keyed.selectExpr("*", "inline(superseded)").selectExpr(
        "run_id",
        *SERIES_DATE_KEY,
        "before AS data",
        *key_exprs,
        "retrieval_date",
        "'revised' AS change_type",
    )
    archive_rows = archive_rows.filter(
        ~F.col("run_id").isin(update.warehouse.mark(refresh.ARCHIVED_RUNS_KEY, []))
    )
    last_id = update.warehouse.last_id(ARCHIVE)
    numbered = assign_surrogate_keys(
        archive_rows, "archive_id", ["run_id", *SERIES_DATE_KEY], last_id
    )
    update.append(
        ARCHIVE, numbered.rows.withColumn("archivedate", time_of[F.col("run_id")])
    )
    update.set_last_id(ARCHIVE, numbered.last_id)
