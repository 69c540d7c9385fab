"""Valid edge-case rows to append to a snapshot.

All data is synthetic, including the API keys and the deliberately malformed response bodies.
"""

import json
from datetime import UTC, date, datetime
from itertools import count
from math import inf, nan

from tests.support import month

FETCHED_AT = datetime(2024, 2, 19, 20, tzinfo=UTC)
BIG_ID = 2**53 + 1

# Prefixes that need escaping as directory names; "Q" produces series codes that collide with those of "QH".
DATASETS = [
    ("Q", "Clash", None),
    ("07", "Numeric", ""),
    ("a b+%/c", None, " x "),
    ("", "Nameless", "N"),
]

CODE_LISTS = [
    *(
        (prefix, "seasonal", code, "S")
        for prefix, code in (("Q", "HR"), ("07", "R"), ("a b+%/c", "R"), ("", "R"))
    ),
    *((prefix, "measure", "01", None) for prefix in ("Q", "07", "a b+%/c", "")),
    ("07", "measure", "01", ""),
    ("07", "measure", "01", 'line\r\nbreak, "quoted" \\'),
    ("07", "sector", "", "Listed as empty"),
    ("07", "sector", "1", "é"),
    ("07", "sector", "21", "😀"),
    ("07", "sector", "21", "～"),
    ("07", "industry", "9", "Ignored"),
]

AREA_CODES = [
    {"prefix": "Q", "area_code": "0000000000", "area_text": "Same spelling"},
    # Area 1 with sector 21 concatenates to the same series code as area 12 with sector 1.
    *(
        {"prefix": "07", "area_code": code, "area_text": "#" + code, "state": ""}
        for code in ("1", "12", "", " ")
    ),
    {"prefix": "a b+%/c", "area_code": "1", "area_type_code": 2},
    {"prefix": "", "area_code": "1"},
    {"prefix": "07"},
]

_OBSERVATION_VALUES = [
    (1, "07", "07R12101", month(40), 1.0),
    (2, "07", "07R12101", month(40), 2.0),
    (3, "07", "07R12101", month(40), 1.0),
    (1, "07", "07R12101", month(41), 16777216.0),
    (6, "07", "07R12101", month(41), 16777217.0),
    (2, "07", "07R12101", month(41), nan),
    (1, "07", "07R12101", month(42), 0.0),
    (2, "07", "07R12101", month(42), -0.0),
    (3, "07", "07R12101", month(42), inf),
    (1, "07", "07R12101", date(1989, 12, 1), 4.0),
    (1, "07", "07R12101", date(1990, 1, 1), 5.0),
    (1, "07", "07R12101", date(2025, 1, 1), 6.0),
    (4, "", "R101", month(40), None),
    (5, "", "R101", month(40), 7.0),
    (4, "a b+%/c", "a b+%/cR101", date(2024, 2, 29), 8.0),
    (4, "QH", "", month(40), 9.0),
    (4, "QH", "ß ", None, 9.0),
    (4, "QH", None, date(2031, 7, 1), 9.0),
    (6, "VR", "FLAT", month(3), 6.0),
    (6, "VR", "FLAT", month(4), nan),
]
OBSERVATIONS = [
    (BIG_ID + index, run_id, prefix, series, day, data, FETCHED_AT)
    for index, (run_id, prefix, series, day, data) in enumerate(_OBSERVATION_VALUES)
]


def _make_body(
    *values: object, day: str | None = "2024-01-01", code: str | None = "A"
) -> str:
    return json.dumps(
        {
            "series": [
                {"code": code, "points": [{"date": day, "value": v} for v in values]}
            ]
        }
    )


_BODIES = [
    _make_body(
        "1.",
        ".5",
        "+2",
        "-3E+2",
        "1d",
        "0x10",
        "Infinity",
        "\t1",
        "1\n",
        " - ",
        "١",
        "1_0",
        "nan",
        "e1",
    ),
    *(
        _make_body("1", day=day)
        for day in (
            "2024-1-1",
            "2024-02-30",
            "2024-01-01 ",
            "2024-01-01\n",
            "2022-12-31",
            None,
        )
    ),
    _make_body("1", code=None),
    _make_body("1", code=""),
    '{"series": [null, 7, {"code": "B", "points": [null, {"DATE": "2024-01-01"}]}, {"code": "C"}]}',
    '{"series": []}',
    '{"series": []} and more',
    "{'series': []}",
    '[{"series": []}]',
    '{"Series": []}',
    '{"series": {}}',
    "null",
]
_ERRORS = ["", "KEY=abc&x=1 api_key=d=e\tf key= key=", "monkey=business\vas usual"]
_RESPONSE_CASES = [
    *((body, None) for body in _BODIES),
    *((_make_body("1"), error) for error in _ERRORS),
]
RESPONSES = [
    (
        BIG_ID + index,
        99,
        "07",
        index // 2,
        ["07R12101", None, "", "", f"C{index}"],
        2023,
        2024,
        FETCHED_AT,
        *response,
    )
    for index, response in enumerate(_RESPONSE_CASES)
] + [(BIG_ID - 1, 98, "", 0, [], 2023, 2024, FETCHED_AT, None, None)] * 2

WIDE_RESPONSES = [
    (
        BIG_ID,
        9,
        "07",
        FETCHED_AT,
        ["A", None, "A"],
        [
            None,
            {"date": month(1), "cells": None},
            {"cells": [1.0]},
            {"date": month(1), "cells": [inf, 2, nan, 4]},
        ],
    ),
    (BIG_ID + 1, 9, "07", FETCHED_AT, [], [{"date": month(1), "cells": [1.0]}]),
]

_ids = count(BIG_ID)


def _make_fact(
    series: str | None, day: date | None, data: float | None, **foreign_keys: int
) -> dict:
    row = {"series": series, "date": day, "data": data, **foreign_keys}
    return {"fact_id": next(_ids), "prefix": "07", "retrieval_date": FETCHED_AT, **row}


STORED_FACTS = [
    *(
        _make_fact("FLAT", month(offset), 5.0, series_id=9001)
        for offset in range(-12, 45)
    ),
    *(
        _make_fact("ZERO", month(offset), 0.0, series_id=9002, date_id=-1)
        for offset in range(14)
    ),
    *(
        _make_fact("zero", month(offset), -0.0, series_id=9003, area_id=9002)
        for offset in range(14)
    ),
    *(
        _make_fact("WILD", month(offset), value)
        for offset, value in enumerate([1.0, inf, nan, -inf, 2.0])
    ),
    _make_fact("WILD", date(1950, 1, 1), 3.0),
    _make_fact("WILD", date(2020, 1, 15), 3.0, series_id=9001),
    _make_fact("FLAT", month(44), None, series_id=9001),
    _make_fact("07R12101", month(40), nan),
    _make_fact("", month(40), 1.0),
    _make_fact(None, None, 1.0),
]

_SERIES_CODE_PARTS = {
    "prefix": "QW",
    "seasonal_code": "R",
    "area_code": "X",
    "sector_code": "000000",
    "measure_code": "04",
}
STORED_SERIES = [
    {"series_id": 9001, "series_code": "FLAT", **_SERIES_CODE_PARTS},
    {"series_id": 9002, "series_code": "FLAT", **_SERIES_CODE_PARTS},
    {"series_id": 9003, **_SERIES_CODE_PARTS, "area_code": None},
    {"series_id": 9004},
]

STORED_AREAS = [
    {
        "area_id": 9001,
        "prefix": "QW",
        "area_code": "X",
        "area_type_code": 2,
        "area_fips_id": "",
    },
    {"area_id": 9002, "prefix": "QW", "area_fips_id": ""},
    {"area_id": 9003, "prefix": "QW"},
    {"area_id": 9004, "prefix": "QW", "area_code": "X", "area_text": "", "state": "ZZ"},
]

EDGE_CASE_ROWS = {
    "datasets": DATASETS,
    "code_lists": CODE_LISTS,
    "area_codes": AREA_CODES,
    "observations": OBSERVATIONS,
    "responses": RESPONSES,
    "wide_responses": WIDE_RESPONSES,
    "stored_facts": STORED_FACTS,
    "stored_series": STORED_SERIES,
    "stored_areas": STORED_AREAS,
    "stored_sectors": [(9001, None, "No code", "QW"), (9002, "20", "Same stem", "QW")],
    "stored_measures": [(9001, "04", None, "QW"), (9002, "04", "No prefix", None)],
    "stored_dates": [{"date_id": 9001}, {"date_id": 9002, "date_full": month(3)}],
    "long_histories": [
        (BIG_ID + n, "CENTURIES", month(-600 * n), (-1.0) ** n * n) for n in range(8)
    ],
}
