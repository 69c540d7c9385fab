"""Jobs that populate staging from a source or its response log and quarantine failures."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart import schemas
from seriesmart.operators.catalogue import (
    BATCH_SIZE,
    CodeLists,
    listed_series,
    plan_requests,
)
from seriesmart.operators.dimensions import filter_new_by_composite_key
from seriesmart.operators.numbering import assign_surrogate_keys
from seriesmart.operators.observations import (
    HAS_KEY,
    LACKS_KEY,
    select_dataset,
    stamp_audit_time,
    union_batches,
)
from seriesmart.runs import Run, YearRange
from seriesmart.session import run_concurrently
from seriesmart.sources import responses
from seriesmart.sources.fetching import REQUEST_KEY, FetchResult, Source
from seriesmart.sources.files import materialize
from seriesmart.sources.warehouse import Update, Warehouse
from seriesmart.sources.wide import unpivot_series

log = logging.getLogger(__name__)

STAGED_RUN_KEY = "staged_run"


def extract_to_staging(
    warehouse: Warehouse,
    lists: CodeLists,
    source: Source,
    run: Run,
    years: YearRange | None = None,
    prefixes: str | Sequence[str] | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Fetch every possible series of the selected datasets (all by default) and overwrite staging with the results.

    A failed request stages nothing; its codes go to the dead-letter table and the run continues. A successful
    request resolves earlier dead letters whose codes and years it covers.
    """
    years = years or YearRange.permitted(run.today)
    if prefixes is not None:
        lists = CodeLists(lists.registry, select_dataset(lists.codes, prefixes))
    if not is_staged(warehouse, run):
        with warehouse.update() as update:
            requests = plan_requests(listed_series(lists), years, batch_size=batch_size)
            resolve_dead_letters(
                update, *stage_requests(update, requests, source, run, years)
            )
    return warehouse.read(schemas.STAGING)


def staged_run(warehouse: Warehouse) -> Run | None:
    """Return the run whose rows are in staging, if any."""
    run_json = warehouse.mark(STAGED_RUN_KEY)
    return Run.from_json(run_json) if run_json else None


def is_staged(warehouse: Warehouse, run: Run) -> bool:
    staged = staged_run(warehouse)
    return staged is not None and (staged.run_id, staged.scope) == (
        run.run_id,
        run.scope,
    )


def fetch_responses(
    warehouse: Warehouse,
    source: Source,
    requests: DataFrame,
    run: Run,
    years: YearRange,
) -> FetchResult:
    """Fetch from the source. Any responses it saves go under the warehouse root, so a restarted job can reuse them."""
    return source.answer(requests, run, years, f"{warehouse.root}/_responses")


def stage_requests(
    update: Update, requests: DataFrame, source: Source, run: Run, years: YearRange
) -> tuple[DataFrame, FetchResult]:
    """Record and send a run's requests, then stage or quarantine the results. Return the requests and fetch result."""
    requests = update.replace(schemas.REQUESTS, requests)
    fetch_result = fetch_responses(update.warehouse, source, requests, run, years)
    run_concurrently(
        update.warehouse.spark,
        partial(stage_observations, update, fetch_result.points, run),
        partial(set_aside, update, fetch_result),
    )
    return requests, fetch_result


def get_unresolved_dead_letters(warehouse: Warehouse) -> DataFrame:
    """Return the dead letters that have not been marked as resolved."""
    resolved = warehouse.read(schemas.RESOLVED_DEAD_LETTERS)
    return filter_new_by_composite_key(
        warehouse.read(schemas.DEAD_LETTERS),
        resolved,
        schemas.RESOLVED_DEAD_LETTERS.columns,
    )


def resolve_dead_letters(
    update: Update, requests: DataFrame, answers: FetchResult
) -> None:
    """Resolve dead letters from before this update whose code and year range are covered by a successful request."""
    if not update.warehouse.has_rows(schemas.DEAD_LETTERS):
        return
    if answers.dead_letters is not None:
        requests = requests.join(answers.dead_letters, REQUEST_KEY, "left_anti")
    fetched_series = requests.selectExpr(
        "explode(series) AS series", "start_year AS first_year", "end_year AS last_year"
    )
    matched = fetched_series.join(
        get_unresolved_dead_letters(update.warehouse), "series"
    )
    update.append(
        schemas.RESOLVED_DEAD_LETTERS,
        matched.filter("first_year <= start_year AND end_year <= last_year"),
    )


def stage_observations(update: Update, points: DataFrame, run: Run) -> DataFrame:
    """Overwrite staging with the fetched points, assigning surrogate keys in request order."""
    numbered = assign_surrogate_keys(
        points, "incubator_id", [*REQUEST_KEY, "point_no", "date"]
    )
    update.mark(STAGED_RUN_KEY, run.to_json())
    return update.replace(
        schemas.STAGING, stamp_audit_time(numbered.rows, "retrieval_date", run.time)
    )


def set_aside(update: Update, answers: FetchResult) -> None:
    """Append a fetch result's dead letters and rejected points to their quarantine tables."""
    if answers.dead_letters is not None:
        if n_failed := update.append(
            schemas.DEAD_LETTERS, answers.dead_letters
        ).count():
            log.warning(
                "%d series were in failed requests and went to the dead letters",
                n_failed,
            )
    if answers.rejected_points is not None:
        update.append(schemas.REJECTED_POINTS, answers.rejected_points)


def stage_responses(warehouse: Warehouse, response_log: DataFrame) -> DataFrame:
    """Overwrite the response staging table with the log's usable points, parsing each response once."""
    with warehouse.update() as update:
        parsed = materialize(responses.parse_log(response_log))
        decoded = responses.decode_responses(parsed)
        staged, _, _ = run_concurrently(
            warehouse.spark,
            partial(
                update.replace,
                schemas.RESPONSE_STAGING,
                responses.to_staging_rows(decoded),
            ),
            partial(append_dead_letters, update, parsed),
            partial(append_rejected_points, update, decoded),
        )
    return staged


def stage_service_responses(
    warehouse: Warehouse, services: Mapping[str, tuple[DataFrame, responses.BodyShape]]
) -> DataFrame:
    """Overwrite the service staging table with points parsed from each service's (`body_id`, `body`, `error`) rows.

    Bodies are deduplicated by `body_id`. Failed responses, invalid bodies and points missing a code or date are
    quarantined. An unparseable value is staged as withheld and also recorded as a rejected point.
    """

    def decode(
        name: str, bodies: DataFrame, layout: responses.BodyShape
    ) -> tuple[DataFrame, DataFrame]:
        deduplicated = bodies.select("body_id", "body", "error").dropDuplicates(
            ["body_id"]
        )
        parsed = materialize(responses.parse_bodies(deduplicated, layout)).withColumn(
            "service", F.lit(name)
        )
        return parsed, responses.typed_points(
            parsed, "service", "body_id", date_format=layout.date_format
        )

    with warehouse.update() as update:
        decoded = run_concurrently(
            warehouse.spark,
            *(partial(decode, name, *args) for name, args in services.items()),
        )
        parsed, points = (union_batches(*dfs) for dfs in zip(*decoded, strict=True))
        failed = responses.with_failure_reason(parsed.filter("entries IS NULL"))
        rejected = (
            responses.with_validation_errors(points)
            .filter("fault IS NOT NULL")
            .withColumnRenamed("fault", "reason")
        )
        staged, _, _ = run_concurrently(
            warehouse.spark,
            partial(update.replace, schemas.SERVICE_STAGING, points.filter(HAS_KEY)),
            partial(
                _append_if_absent,
                update,
                schemas.FAILED_BODIES,
                failed,
                "service",
                "body_id",
            ),
            partial(
                _append_if_absent,
                update,
                schemas.REJECTED_SERVICE_POINTS,
                rejected,
                "service",
                "body_id",
            ),
        )
    return staged


def append_dead_letters(update: Update, parsed: DataFrame) -> DataFrame:
    """Append and return dead letters for failed responses, skipping responses already recorded."""
    return _append_if_absent(
        update,
        schemas.DEAD_LETTERS,
        responses.dead_letters(parsed),
        "run_id",
        "response_id",
    )


def append_rejected_points(update: Update, decoded: DataFrame) -> DataFrame:
    """Append and return rejected points, skipping responses already recorded."""
    rejected = responses.rejected_points(decoded)
    return _append_if_absent(
        update, schemas.REJECTED_POINTS, rejected, "run_id", "response_id"
    )


def unpivot_wide_responses(warehouse: Warehouse, frames: DataFrame) -> DataFrame:
    """Unpivot wide frames into observations, quarantining cells without a series or date."""
    with warehouse.update() as update:
        _append_if_absent(
            update, schemas.REJECTED_CELLS, _get_invalid_cells(frames), "frame_id"
        )
    return unpivot_series(frames).filter(HAS_KEY)


def stage_wide_frames(warehouse: Warehouse, frames: DataFrame, run: Run) -> None:
    """Overwrite staging with unpivoted wide frames, including null values, ordered by run, frame, line and column."""
    with warehouse.update() as update:
        cells = unpivot_series(frames, "run_id").filter(HAS_KEY)
        numbered = assign_surrogate_keys(
            cells, "incubator_id", ["run_id", "frame_id", "line_no", "column_no"]
        ).rows
        rows = numbered.withColumns(
            {
                "batch_id": F.col("frame_id"),
                "start_year": F.lit(None),
                "end_year": F.lit(None),
            }
        )
        run_concurrently(
            warehouse.spark,
            partial(
                update.replace,
                schemas.STAGING,
                stamp_audit_time(rows, "retrieval_date", run.time),
            ),
            partial(update.append, schemas.REJECTED_CELLS, _get_invalid_cells(frames)),
        )
        update.mark(STAGED_RUN_KEY, run.to_json())


def _get_invalid_cells(frames: DataFrame) -> DataFrame:
    has_null_key = F.exists("series", F.isnull) | F.exists(
        "frame", lambda line: F.isnull(line["date"])
    )
    return unpivot_series(frames.filter(has_null_key)).filter(LACKS_KEY)


def _append_if_absent(
    update: Update, table: schemas.Table, rows: DataFrame, *origin: str
) -> DataFrame:
    return update.append(
        table, filter_new_by_composite_key(rows, update.warehouse.read(table), origin)
    )
