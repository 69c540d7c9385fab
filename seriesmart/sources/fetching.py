"""Data sources for batched requests: a remote service called from the executors, or a table."""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmart.functions.values import mask_credentials
from seriesmart.operators.joins import fits_broadcast
from seriesmart.operators.observations import (
    RELEASE_ORDER,
    filter_year_range,
    last_write_wins,
    stamp_audit_time,
)
from seriesmart.runs import Run, YearRange
from seriesmart.schemas import REQUESTS
from seriesmart.sources import files, responses

REQUEST_KEY = ["prefix", "start_year", "end_year", "batch_id"]
RESULT_COLUMNS = [*REQUEST_KEY, "point_no", "series", "date", "data"]
FETCHED_SCHEMA = f"{REQUESTS.ddl}, body string, error string"

# Takes series codes, a start year and an end year, and returns a JSON body; raises if the request fails.
Fetch = Callable[[Sequence[str], int, int], str]


class FetchResult(NamedTuple):
    """Fetched data and failures. `points` has `RESULT_COLUMNS`, ordered within a request by (`point_no`, `date`)."""

    points: DataFrame
    dead_letters: DataFrame | None = None
    rejected_points: DataFrame | None = None


class Source(Protocol):
    def answer(
        self, requests: DataFrame, run: Run, years: YearRange, folder: str | None = None
    ) -> FetchResult:
        """Execute each request once. `years` covers the year ranges of all requests.

        A slow source may checkpoint to `folder` and resume when called again with the same run and requests.
        """


def fetch_series(requests: DataFrame, fetch: Fetch, connections: int) -> DataFrame:
    """Call `fetch` once per request across `connections` tasks, adding the response `body` or the `error`.

    Every action on the result resends the requests, so materialize it before use. A task retried after
    executor loss also resends its requests, which is safe because they are read-only.
    """

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row_index, request in enumerate(batch.itertuples()):
                body = error = None
                try:
                    body = fetch(
                        list(request.series),
                        int(request.start_year),
                        int(request.end_year),
                    )
                except Exception as exc:
                    error = f"{type(exc).__name__}: {exc}"
                yield batch.iloc[[row_index]].assign(body=[body], error=[error])

    partitioned_requests = requests.select(*REQUESTS.columns).repartition(
        connections, *REQUEST_KEY
    )
    raw_responses = partitioned_requests.mapInPandas(fetch_partition, FETCHED_SCHEMA)
    return raw_responses.withColumn("error", mask_credentials("error"))


@dataclass(frozen=True)
class ServiceSource:
    """A source that calls a remote service through `fetch` from at most `connections` concurrent tasks.

    Rate-limited fetching takes hours, so requests run in separately checkpointed groups (waves). Losing an
    executor repeats about `requests_per_task` requests, and a restarted job skips completed waves.
    """

    fetch: Fetch
    connections: int = 1
    requests_per_task: int = 2000
    shape: responses.BodyShape = responses.BodyShape()

    def answer(
        self, requests: DataFrame, run: Run, years: YearRange, folder: str | None = None
    ) -> FetchResult:
        folder = f"{folder or files.create_scratch_folder(requests.sparkSession, 'responses')}/run-{run.run_id}"
        raw_responses = self._fetch_in_waves(requests, folder).withColumns(
            {"response_id": _request_id(), "run_id": F.lit(run.run_id)}
        )
        response_log = files.materialize(
            responses.parse_bodies(
                stamp_audit_time(raw_responses, "fetched_at", run.time), self.shape
            )
        )
        decoded_points = responses.decode_responses(
            response_log, self.shape.date_format
        )
        return FetchResult(
            responses.usable_points(decoded_points).select(*RESULT_COLUMNS),
            responses.dead_letters(response_log),
            responses.rejected_points(decoded_points),
        )

    def _fetch_in_waves(self, requests: DataFrame, folder: str) -> DataFrame:
        spark = requests.sparkSession
        n_requests, fingerprint = requests.agg(
            F.count("*"), F.bit_xor(_request_id())
        ).first()
        folder = f"{folder}-{fingerprint}"
        n_waves = math.ceil(n_requests / (self.connections * self.requests_per_task))
        bucketed_requests = requests.select(
            *REQUESTS.columns,
            F.pmod(_request_id(), F.lit(max(n_waves, 1))).alias("wave"),
        )
        _write_if_absent(
            bucketed_requests.hint("rebalance", "wave"), f"{folder}/requests", "wave"
        )
        waves = [
            name
            for name in files.list_names(spark, f"{folder}/requests")
            if name.startswith("wave=")
        ]
        for wave in waves:
            wave_requests = spark.read.schema(REQUESTS.ddl).parquet(
                f"{folder}/requests/{wave}"
            )
            _write_if_absent(
                fetch_series(wave_requests, self.fetch, self.connections),
                f"{folder}/{wave}",
            )
        return spark.read.schema(FETCHED_SCHEMA).parquet(
            *(f"{folder}/{wave}" for wave in waves)
        )


def _request_id() -> Column:
    """Return a deterministic hash that identifies a request within its run."""
    return F.shiftrightunsigned(F.xxhash64(*REQUESTS.columns), 1)


def _write_if_absent(df: DataFrame, path: str, *partition_by: str) -> None:
    """Atomically write `df` to `path` as Parquet, unless the path already exists."""
    if not files.exists(df.sparkSession, path):
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        df.write.partitionBy(*partition_by).parquet(temp_path)
        files.move(df.sparkSession, temp_path, path)


@dataclass(frozen=True)
class TableSource:
    """A source that returns the latest row per key from an observations table, such as a bulk download.

    If `refuses` is set, an entire request is rejected when that regex matches any of its series codes.
    """

    observations: DataFrame
    refuses: str | None = None

    def answer(
        self, requests: DataFrame, run: Run, years: YearRange, folder: str | None = None
    ) -> FetchResult:
        if self.refuses is None:
            return FetchResult(self._points(requests, years))
        is_rejected = F.exists("series", lambda code: code.rlike(self.refuses))
        rejected_requests = requests.where(is_rejected).withColumns(
            {
                "response_id": F.lit(None),
                "run_id": F.lit(run.run_id),
                "error": F.lit("request refused: malformed series code"),
            }
        )
        points = self._points(requests.where(~is_rejected), years)
        return FetchResult(points, responses.quarantine_failures(rejected_requests))

    def _points(self, requests: DataFrame, years: YearRange) -> DataFrame:
        requested_series = requests.selectExpr(
            *REQUEST_KEY, "posexplode(series) AS (point_no, series)"
        )
        df = filter_year_range(self.observations, years).select(
            "series", "date", "data", *RELEASE_ORDER
        )
        # Skewed series must be deduplicated before any shuffle, so filter out unrequested series with a
        # broadcast semi join if the requests are small enough, and otherwise only by the min/max requested code.
        if fits_broadcast(requested_series):
            df = df.join(requested_series, "series", "left_semi")
        else:
            df = df.where(
                F.col("series").between(
                    *requested_series.agg(F.min("series"), F.max("series")).first()
                )
            )
        matched_points = requested_series.join(last_write_wins(df), "series")
        return matched_points.where(
            "year(date) BETWEEN start_year AND end_year"
        ).select(*RESULT_COLUMNS)
