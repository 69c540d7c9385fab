"""Bisect failed request batches to isolate the series codes that a source rejects."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.operators.observations import union_batches
from seriesmart.runs import Run, YearRange
from seriesmart.sources.fetching import REQUEST_KEY, FetchResult, Source
from seriesmart.sources.files import materialize

# A sub-batch's ID is the original batch ID times this multiplier, plus the offset of its first code.
BATCH_ID_MULTIPLIER = 1 << 20


@dataclass(frozen=True)
class BisectingSource:
    """A `source` wrapper that bisects and retries failed requests, down to individual codes.

    Only codes that fail individually become dead letters; data for the rest is returned under the original batch ID.
    Successful codes are never retried. A batch of n codes with one invalid code takes about 2 log2(n) extra requests,
    but one that fails for any other reason takes 2n, so don't use this during a source outage.
    """

    source: Source

    def answer(
        self, requests: DataFrame, run: Run, years: YearRange, folder: str | None = None
    ) -> FetchResult:
        pending = requests.withColumn(
            "batch_id", F.col("batch_id") * BATCH_ID_MULTIPLIER
        )
        results = []
        while not results or not pending.isEmpty():
            points, dead_letters, rejected = self.source.answer(
                pending, run, years, folder
            )
            failed = (
                pending.limit(0)
                if dead_letters is None
                else materialize(pending.join(dead_letters, REQUEST_KEY, "left_semi"))
            )
            single_code_failures = failed.filter("size(series) = 1").select(
                *REQUEST_KEY
            )
            results.append(
                (
                    points,
                    (
                        None
                        if dead_letters is None
                        else dead_letters.join(single_code_failures, REQUEST_KEY)
                    ),
                    rejected,
                )
            )
            pending = _bisect_requests(failed.filter("size(series) > 1"))
        points, final_dead_letters, rejected = (
            _union_optional(dfs) for dfs in zip(*results, strict=True)
        )
        original_batch_id = {"batch_id": F.expr(f"batch_id div {BATCH_ID_MULTIPLIER}")}
        points = points.withColumns(
            {
                "point_no": F.expr(f"int(batch_id % {BATCH_ID_MULTIPLIER} + point_no)"),
                **original_batch_id,
            }
        )
        return FetchResult(
            points,
            (
                None
                if final_dead_letters is None
                else final_dead_letters.withColumns(original_batch_id)
            ),
            rejected,
        )


def _bisect_requests(requests: DataFrame) -> DataFrame:
    midpoint = "int(size(series) / 2)"
    halves = f"batch_id, slice(series, 1, {midpoint}), batch_id + {midpoint}, slice(series, {midpoint} + 1, size(series))"
    return requests.selectExpr(
        "prefix", "start_year", "end_year", f"stack(2, {halves}) AS (batch_id, series)"
    )


def _union_optional(dfs: Sequence[DataFrame | None]) -> DataFrame | None:
    present = [df for df in dfs if df is not None]
    return union_batches(*present) if present else None
