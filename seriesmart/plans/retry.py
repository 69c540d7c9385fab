"""Retry the series whose requests failed and have not succeeded since.

Dead letters are never deleted. A dead letter is unresolved until it also appears in the resolved dead letters table.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.operators.catalogue import BATCH_SIZE, batch_requests
from seriesmart.operators.joins import salted_join
from seriesmart.operators.numbering import rank_within
from seriesmart.plans.extract import (
    append_dead_letters,
    is_staged,
    get_unresolved_dead_letters,
    stage_requests,
)
from seriesmart.plans.refresh import check_already_loaded
from seriesmart.runs import Run, YearRange
from seriesmart.schemas import RESOLVED_DEAD_LETTERS
from seriesmart.session import run_concurrently
from seriesmart.sources.fetching import Source
from seriesmart.sources.files import materialize, scratch_scope
from seriesmart.sources.responses import parse_log
from seriesmart.sources.warehouse import Warehouse

RETRY_GROUP_KEY = ["prefix", "start_year", "end_year"]


@scratch_scope()
def record_response_log(warehouse: Warehouse, log: DataFrame) -> None:
    """Record a log's failures as dead letters, and resolve those covered by a later successful response."""
    # Only whether `entries` is null matters here, so empty the array before materializing.
    outcomes = materialize(
        parse_log(log).withColumn("entries", F.slice("entries", 1, 0))
    )
    successful_responses = outcomes.filter("entries IS NOT NULL").withColumn(
        "series", F.explode("series")
    )
    coverage = (
        successful_responses.groupBy("series", "start_year", "end_year")
        .agg(F.max("response_id").alias("response_id"))
        .groupBy("series")
        .agg(
            F.collect_list(F.struct("start_year", "end_year", "response_id")).alias(
                "covers"
            )
        )
    )
    is_covered = """
        exists(covers, good -> good.response_id > response_id
                               AND good.start_year <= start_year AND good.end_year >= end_year)
    """
    with warehouse.update() as update:
        dead_letters = get_unresolved_dead_letters(warehouse).unionByName(
            append_dead_letters(update, outcomes)
        )
        matched_dead_letters = salted_join(
            dead_letters, coverage, ["series"], spread_by="response_id", how="inner"
        )
        update.append(RESOLVED_DEAD_LETTERS, matched_dead_letters.filter(is_covered))


@scratch_scope()
def retry_failed_series(
    warehouse: Warehouse, source: Source, run: Run, batch_size: int = BATCH_SIZE
) -> None:
    """Retry each unresolved series code once per failed year range, and overwrite staging with the responses.

    Existing dead letters are marked resolved; a request that fails again creates new ones under this run. One invalid
    code can fail a whole request, so a smaller `batch_size` recovers more of the valid codes.
    """
    if is_staged(warehouse, run) or check_already_loaded(warehouse, run):
        return
    dead_letters = get_unresolved_dead_letters(warehouse)
    first_year, last_year = dead_letters.agg(
        F.min("start_year"), F.max("end_year")
    ).first()
    if first_year is None:
        return
    failed_series = dead_letters.selectExpr(
        *RETRY_GROUP_KEY, "series AS series_code"
    ).distinct()
    requests = batch_requests(
        rank_within(failed_series, RETRY_GROUP_KEY, ["series_code"], "ordinal"),
        RETRY_GROUP_KEY,
        batch_size,
    )
    with warehouse.update() as update:
        run_concurrently(
            warehouse.spark,
            partial(
                stage_requests,
                update,
                requests,
                source,
                run,
                YearRange(first_year, last_year),
            ),
            partial(update.append, RESOLVED_DEAD_LETTERS, dead_letters),
        )
