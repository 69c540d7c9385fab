"""Micro-batch sinks for the streaming jobs. Results are independent of batch boundaries and arrival order.

The tables are merge-on-read: a micro-batch only appends its changes, so read them through this module's functions.
A year partition is compacted once it reaches `MAX_GROWTH_FACTOR` times its last compacted size. This bounds write
amplification: over time, rows written stay proportional to rows received, however small the micro-batches are.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmart import schemas
from seriesmart.functions.dates import truncate_to_utc_hour
from seriesmart.operators import observations as staged
from seriesmart.operators.facts import current_facts
from seriesmart.operators.joins import repartition_by_row_count
from seriesmart.operators.keys import build_series_lookup
from seriesmart.operators.observations import (
    HAS_KEY,
    LACKS_KEY,
    RELEASE_ORDER,
    union_batches,
)
from seriesmart.operators.series_years import (
    SERIES_YEAR_COLUMNS,
    YEARLY_JOIN_KEY,
    SeriesYears,
)
from seriesmart.plans.extract import append_dead_letters, append_rejected_points
from seriesmart.schemas import SERIES_DATE_KEY, Table
from seriesmart.session import run_concurrently
from seriesmart.sources import responses
from seriesmart.sources.files import materialize
from seriesmart.sources.warehouse import Update, Warehouse, empty_table

RESPONSE_ORDER = ("run_id", "response_id", "point_no")
FILE_SORT_COLUMNS = ["year", *SERIES_DATE_KEY]
DATASET_HOUR_KEY = ["prefix", "hour_start"]
MAX_GROWTH_FACTOR = 3


def live_facts(warehouse: Warehouse) -> DataFrame:
    """Read the streaming fact table. Before the first micro-batch, return the loaded facts with a null `run_id`."""
    if warehouse.has_table(schemas.LIVE_FACTS):
        return _get_latest_releases(warehouse.read(schemas.LIVE_FACTS)).select(
            *schemas.LIVE_FACTS.columns
        )
    loaded_df = current_facts(warehouse.read(schemas.FACT)).selectExpr(
        *SERIES_DATE_KEY, "data", "year(date) AS year"
    )
    return union_batches(empty_table(warehouse.spark, schemas.LIVE_FACTS), loaded_df)


def response_facts(warehouse: Warehouse) -> DataFrame:
    """Return the latest value per key from the streamed responses."""
    return _get_latest_responses(warehouse.read(schemas.RESPONSE_FACTS)).select(
        *schemas.RESPONSE_FACTS.columns
    )


def revision_log(warehouse: Warehouse) -> DataFrame:
    """Read the revision log, excluding entries retracted by late-arriving rows."""
    return _compact_changelog(warehouse.read(schemas.REVISION_LOG)).drop("sign")


def upsert_facts(update: Update, observations: DataFrame) -> None:
    """Upsert the latest value per key. Facts store their `run_id`, so a late row never overwrites a newer one."""
    valid_df = observations.filter(HAS_KEY).select(
        *SERIES_DATE_KEY, "data", *RELEASE_ORDER
    )
    rejected_df = observations.filter(LACKS_KEY).withColumnRenamed("obs_id", "row_id")
    if not update.warehouse.has_table(schemas.LIVE_FACTS):
        # Batch-loaded facts have a null run_id, which sorts before every run; fact_id breaks ties among them.
        loaded_df = update.warehouse.read(schemas.FACT).selectExpr(
            *SERIES_DATE_KEY, "data", "fact_id AS obs_id"
        )
        valid_df = union_batches(loaded_df, valid_df)
    latest_df = staged.last_write_wins(valid_df).withColumn(
        "obs_id", F.expr("if(run_id IS NULL, NULL, obs_id)")
    )
    run_concurrently(
        update.warehouse.spark,
        partial(
            _append_and_compact,
            update,
            schemas.LIVE_FACTS,
            latest_df,
            _get_latest_releases,
        ),
        partial(update.append, schemas.REJECTED_ROWS, rejected_df),
    )


def log_revisions(update: Update, observations: DataFrame) -> None:
    """Store each run's vintages and log the values they revise.

    A late row can add, change or retract entries. The log for the affected series and years is therefore computed
    with and without the micro-batch, and the difference is appended, with `sign` -1 marking a retraction.
    """
    existing_df = update.warehouse.read(schemas.VINTAGES)
    series_years = SeriesYears.of(observations)
    appended_df = _append_and_compact(
        update,
        schemas.VINTAGES,
        series_years.collapse(observations, staged.vintages),
        _merge_vintages,
    )
    vintages_df = union_batches(
        series_years.pick(existing_df).selectExpr("*", "true AS was_known"), appended_df
    )
    sign_expr = "explode(if(was_known, array(-1, 1), array(1))) AS sign"
    signed_df = repartition_by_row_count(
        vintages_df, 2 * vintages_df.count(), SERIES_YEAR_COLUMNS
    ).selectExpr("* EXCEPT (was_known)", sign_expr)
    run_window = Window.partitionBy(*YEARLY_JOIN_KEY, "sign").orderBy("run_id")
    deduplicated_df = staged.deduplicate_by_key(
        signed_df, [*YEARLY_JOIN_KEY, "sign", "run_id"], ["obs_id"]
    )
    lag_cols = {
        "previous_run_id": F.lag("run_id").over(run_window),
        "old_data": F.lag("data").over(run_window),
    }
    revisions_df = (
        deduplicated_df.withColumns(lag_cols)
        .filter("old_data <> data")
        .withColumnRenamed("data", "new_data")
    )
    _append_and_compact(
        update,
        schemas.REVISION_LOG,
        _compact_changelog(revisions_df),
        _compact_changelog,
    )


def ingest_responses(update: Update, log: DataFrame) -> None:
    """Upsert the latest value per key from raw responses, quarantining each failure and invalid point once."""
    parsed_df = materialize(responses.parse_log(log))
    decoded_df = responses.decode_responses(parsed_df)
    latest_df = _get_latest_responses(
        responses.to_staging_rows(decoded_df).drop("prefix")
    )
    run_concurrently(
        update.warehouse.spark,
        partial(
            _append_and_compact,
            update,
            schemas.RESPONSE_FACTS,
            latest_df,
            _get_latest_responses,
        ),
        partial(append_dead_letters, update, parsed_df),
        partial(append_rejected_points, update, decoded_df),
    )


def count_by_hour(update: Update, observations: DataFrame) -> None:
    """Add a micro-batch to the hourly counts of rows, withheld values, rows with null keys and unknown series."""
    warehouse = update.warehouse
    table = schemas.HOURLY_COUNTS
    # Pre-aggregate by series so that a frequently polled series contributes only one row per hour to the join.
    series_counts_df = observations.groupBy(
        "prefix", truncate_to_utc_hour("retrieval_date").alias("hour_start"), "series"
    ).agg(
        F.count("*").alias("n_rows"),
        F.expr("count_if(data IS NULL OR isnan(data)) AS n_withheld"),
        F.expr(f"count_if({LACKS_KEY}) AS n_unusable"),
    )
    series_lookup_df = build_series_lookup(warehouse.read(schemas.DIM_SERIES)).select(
        "series", "series_id"
    )
    batch_counts_df = series_counts_df.join(
        series_lookup_df, "series", "left"
    ).withColumn(
        "n_unknown", F.expr("if(series IS NOT NULL AND series_id IS NULL, n_rows, 0)")
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in table.columns
        if name not in DATASET_HOUR_KEY
    ]
    update.replace(
        table,
        union_batches(warehouse.read(table), batch_counts_df)
        .groupBy(*DATASET_HOUR_KEY)
        .agg(*sum_exprs),
    )


def _get_latest_releases(rows: DataFrame) -> DataFrame:
    return staged.last_write_wins(rows, RELEASE_ORDER)


def _get_latest_responses(rows: DataFrame) -> DataFrame:
    return staged.last_write_wins(rows, RESPONSE_ORDER)


def _merge_vintages(rows: DataFrame) -> DataFrame:
    return staged.vintages(
        repartition_by_row_count(rows, rows.count(), SERIES_YEAR_COLUMNS),
        YEARLY_JOIN_KEY,
    )


def _compact_changelog(entries: DataFrame) -> DataFrame:
    group_cols = [name for name in schemas.REVISION_LOG.columns if name != "sign"]
    return (
        entries.groupBy(*group_cols)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign <> 0")
    )


def _append_and_compact(
    update: Update,
    table: Table,
    rows: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Append `rows`, compact year partitions at the growth limit using `merge`, and return the appended rows."""
    existing_df = update.warehouse.read(table)
    marker_key = f"rows_by_year/{table.name}"
    appended_df = update.append(table, _sort_for_write(rows))
    year_sizes = {
        year: (compacted, total)
        for year, compacted, total in update.warehouse.mark(marker_key, [])
    }
    appended_counts = dict(appended_df.groupBy("year").count().collect())
    for year, count in appended_counts.items():
        compacted, total = year_sizes.get(year, (count, 0))
        year_sizes[year] = compacted, total + count
    if years_to_compact := [
        year
        for year in appended_counts
        if year_sizes[year][1] >= MAX_GROWTH_FACTOR * year_sizes[year][0]
    ]:
        uncompacted_df = existing_df.unionByName(appended_df).filter(
            F.col("year").isin(years_to_compact)
        )
        compacted_df = update.replace_partitions(
            table, _sort_for_write(merge(uncompacted_df)), zip(years_to_compact)
        )
        compacted_counts = dict(compacted_df.groupBy("year").count().collect())
        year_sizes |= {
            year: (compacted_counts.get(year, 0),) * 2 for year in years_to_compact
        }
    update.mark(marker_key, [[year, *size] for year, size in year_sizes.items()])
    return appended_df


def _sort_for_write(rows: DataFrame) -> DataFrame:
    """Rebalance by year and sort, so large recent years are split across tasks and older years get one file each."""
    return (
        rows.withColumn("year", F.year("date"))
        .hint("rebalance", "year")
        .sortWithinPartitions(*FILE_SORT_COLUMNS)
    )
