"""Tests for CSV code lists, unpivoting and the service client. All API keys are dummy test values."""

import io
import json
from collections import Counter
from datetime import date
from math import inf, nan
from urllib.error import URLError

import pytest
from pyspark.sql import functions as F

from seriesmart import schemas
from seriesmart.runs import Run, YearRange
from seriesmart.sources import service
from seriesmart.sources.code_lists import MissingListsError, read_code_lists
from seriesmart.sources.fetching import ServiceSource
from seriesmart.sources.wide import unpivot_columns
from tests.support import (
    AREA_HEADER,
    LIST_FILES,
    frame,
    make_timestamp,
    month,
    collect_row_counts,
    write_lists,
)


def _codes(code_lists, list_name):
    return collect_row_counts(
        code_lists.codes.filter(f"list_name = '{list_name}'"), "prefix", "code"
    )


def test_code_lists_preserve_leading_zeros_and_ignore_filename_case(spark, tmp_path):
    code_lists = read_code_lists(
        spark,
        write_lists(tmp_path, {**LIST_FILES, "CC/area_codes.csv": "not registered"}),
    )
    assert _codes(code_lists, "area") == Counter(
        [("AA", "01"), ("AA", "02"), ("BB", "01")]
    )
    assert _codes(code_lists, "sector") == Counter(
        [("AA", ""), ("BB", "000"), ("BB", "100")]
    )


def test_code_lists_support_bom_multipart_and_header_only_csvs(spark, tmp_path):
    files = {
        "BB/area_codes.csv/part-0.csv": AREA_HEADER + "3,01,North,NO,01,001\n",
        "BB/area_codes.csv/part-1.csv": AREA_HEADER + '3,02,"South,\nFar",SO,02,002\n',
        "BB/measure_codes.csv": "﻿measure_code,measure_text\r\n03,Pay\r\n",
        "BB/seasonal_codes.csv": LIST_FILES["BB/seasonal_codes.csv"],
        "BB/sector_codes.csv": "sector_code,sector_text",
    }
    code_lists = read_code_lists(spark, write_lists(tmp_path, files), "BB")
    assert collect_row_counts(code_lists.codes, "code", "label") == Counter(
        [
            ("01", "North"),
            ("02", "South,\nFar"),
            ("03", "Pay"),
            ("U", "As reported"),
            ("", None),
        ]
    )


@pytest.mark.parametrize(
    ("name", "text"),
    [
        ("BB/measure_codes.csv", "measure_text,measure_code\nPay,03"),
        ("BB/sector_codes.csv", "industry_code,industry_text\n000,All"),
        ("prefix.csv", "prefix,prefix_long,prefix_desc\nAA,HH,Households"),
    ],
)
def test_csv_header_mismatch_raises_error(spark, tmp_path, name, text):
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_code_lists(spark, write_lists(tmp_path, {**LIST_FILES, name: text}))


def test_all_missing_code_lists_are_reported(spark, tmp_path, caplog):
    available_files = {
        name: text for name, text in LIST_FILES.items() if "area" not in name.lower()
    }
    lists_dir = write_lists(tmp_path, available_files)
    with pytest.raises(MissingListsError) as exc_info:
        read_code_lists(spark, lists_dir)
    assert exc_info.value.missing == ["AA/area_codes.csv", "BB/area_codes.csv"]
    assert not _codes(read_code_lists(spark, lists_dir, strict=False), "area")
    assert "AA/area_codes.csv, BB/area_codes.csv" in caplog.text


def test_unpivot_keeps_missing_values_as_nulls(spark):
    wide_df = frame(
        spark,
        "date date, `A.1` double, B double",
        [(month(0), 1.0, nan), (month(1), None, 4.0)],
    )
    assert collect_row_counts(unpivot_columns(wide_df)) == Counter(
        [
            (month(0), "A.1", 1.0),
            (month(0), "B", None),
            (month(1), "A.1", None),
            (month(1), "B", 4.0),
        ]
    )


def test_service_source_fetches_each_batch_once_and_dead_letters_failures(
    spark, tmp_path
):
    call_log_path = str(tmp_path / "calls")

    def fake_fetch(series, start_year, end_year):
        with open(call_log_path, "a") as call_log:
            call_log.write(series[0])
        if "B" in series:
            raise OSError("refused for key=made-up-secret&retry=no")
        points = [
            {"date": f"{year}-01-01", "value": "1.5"}
            for year in (start_year, end_year + 1)
        ]
        return (
            "<html>"
            if "D" in series
            else json.dumps({"series": [{"code": series[0], "points": points}]})
        )

    batches = [
        ("AA", batch_id, codes, 2023, 2024)
        for batch_id, codes in enumerate([["A"], ["B", "C"], ["D"]])
    ]
    requests_df = frame(spark, schemas.REQUESTS, batches)
    source = ServiceSource(fake_fetch, connections=2, requests_per_task=1)
    # The second call simulates a job restart, which reuses the checkpointed responses.
    for _ in range(2):
        result = source.answer(
            requests_df,
            Run(7, make_timestamp(1)),
            YearRange(2023, 2024),
            str(tmp_path / "saved"),
        )

    assert collect_row_counts(result.points, "series", "date", "data") == Counter(
        [("A", date(2023, 1, 1), 1.5)]
    )
    redacted_error = "OSError: refused for key=***&retry=no"
    assert collect_row_counts(
        result.dead_letters, "series", "reason", "error"
    ) == Counter(
        [
            ("B", "error", redacted_error),
            ("C", "error", redacted_error),
            ("D", "bad_body", None),
        ]
    )
    assert collect_row_counts(result.rejected_points, "raw_date", "reason") == Counter(
        [("2025-01-01", "out_of_range")]
    )
    assert sorted((tmp_path / "calls").read_text()) == ["A", "B", "D"]

    backfill_result = source.answer(
        requests_df.withColumn("start_year", F.lit(2020)),
        Run(7, make_timestamp(1)),
        YearRange(2020, 2024),
    )
    assert not collect_row_counts(
        backfill_result.dead_letters, "response_id"
    ) & collect_row_counts(result.dead_letters, "response_id")
    assert source.answer(
        requests_df.limit(0), Run(7, make_timestamp(1)), YearRange(2023, 2024)
    ).points.isEmpty()


def test_http_client_throttles_requests_and_redacts_api_key(monkeypatch):
    requests, sleep_calls = [], []
    monkeypatch.setattr(service.time, "sleep", sleep_calls.append)

    def fake_open_url(request, timeout):
        requests.append(request)
        if len(requests) == 1:
            raise URLError(f"{request.full_url}: made up/key has expired")
        return io.BytesIO(b'{"series": []}')

    fetch = service.http_fetch(
        "https://figures.invalid/series", "made up/key", open_url=fake_open_url
    )
    with pytest.raises(ConnectionError) as exc_info:
        fetch(["A"], 2023, 2024)
    assert "made" not in str(exc_info.value)
    assert fetch(["B"], 2023, 2024) == '{"series": []}'
    assert requests[1].full_url.endswith("?key=made+up%2Fkey")
    assert json.loads(requests[1].data) == {
        "series": ["B"],
        "start_year": 2023,
        "end_year": 2024,
    }
    assert sleep_calls == [service.PAUSE_SECONDS] * 2
