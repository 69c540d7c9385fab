"""Test the decoder against hand-computed rows. The malformed response bodies and the access key are synthetic."""

import json
from collections import Counter
from datetime import date

from seriesmart import schemas
from seriesmart.plans.extract import stage_service_responses
from seriesmart.sources.responses import BodyShape
from tests.support import frame, collect_row_counts

VALID_POINT = {"date": "2024-02-01", "value": "2"}
DAY = date(2024, 2, 1)


def _make_responses(spark, *bodies):
    rows = [
        (n, body if isinstance(body, str) else json.dumps(body), None)
        for n, body in enumerate(bodies)
    ]
    return frame(
        spark,
        "body_id bigint, body string, error string",
        [*rows, *rows, (99, "{}", "bad key=made-up")],
    )


def test_malformed_point_or_entry_does_not_affect_valid_records(spark, warehouse):
    mixed_entry = {"code": "D", "points": [[VALID_POINT], None, "", VALID_POINT]}
    responses = _make_responses(
        spark,
        {
            "series": [
                {"code": "A", "points": [5, VALID_POINT]},
                {"code": "B", "points": [VALID_POINT]},
            ]
        },
        {
            "series": [
                "x",
                {"code": "C", "points": 7},
                mixed_entry,
                {"points": [VALID_POINT]},
            ]
        },
    )
    staged = stage_service_responses(warehouse, {"plain": (responses, BodyShape())})
    assert collect_row_counts(
        staged, "body_id", "point_no", "series", "date", "data"
    ) == Counter([(0, 1, "A", DAY, 2.0), (0, 2, "B", DAY, 2.0), (1, 3, "D", DAY, 2.0)])
    assert collect_row_counts(
        warehouse.read(schemas.REJECTED_SERVICE_POINTS), "body_id", "point_no", "reason"
    ) == Counter(
        [
            (0, 0, "bad_date"),
            (1, 0, "bad_date"),
            (1, 1, "bad_date"),
            (1, 2, "bad_date"),
            (1, 4, "no_series"),
        ]
    )


def test_rejects_body_with_trailing_text_after_json_object(spark, warehouse):
    body = json.dumps({"series": [{"code": "A", "points": [VALID_POINT]}]})
    suffixes = [
        " \n",
        ",null] junk",
        " junk",
        f",{body}",
        ',{"_seal":0}]} junk',
        "]",
        f'],"sealed":[null,{body}',
    ]
    for _ in range(2):
        services = {
            "plain": (
                _make_responses(spark, *(body + suffix for suffix in suffixes)),
                BodyShape(),
            )
        }
        assert collect_row_counts(
            stage_service_responses(warehouse, services), "body_id"
        ) == Counter([(0,)])
    assert collect_row_counts(
        warehouse.read(schemas.FAILED_BODIES), "body_id", "error"
    ) == Counter([*((n, None) for n in range(1, len(suffixes))), (99, "bad key=***")])


def test_decodes_custom_response_layout(spark, warehouse):
    layout = BodyShape(
        "reply.all items", "about.id", "about.rows", "when.day", "figure", "d.M.yyyy"
    )
    values_by_date = {
        "1.2.2024": 1e-7,
        "30.2.2024": 1,
        "2024-02-01": 1,
        "01.02.1850": None,
    }
    rows = [
        {"when": {"day": day}, "figure": value, "Figure": 9}
        for day, value in values_by_date.items()
    ]
    responses = _make_responses(
        spark,
        {"reply": {"all items": [{"about": {"id": "A", "rows": rows}}]}},
        {
            "reply": {
                "all items": [{"about": {"id": "B", "rows": [{"when": 3}, *rows[:1]]}}]
            }
        },
        {"series": []},
    )
    assert collect_row_counts(
        stage_service_responses(warehouse, {"other": (responses, layout)})
    ) == Counter(
        [
            ("other", 0, 0, "A", DAY, 1e-7),
            ("other", 0, 3, "A", date(1850, 2, 1), None),
            ("other", 1, 1, "B", DAY, 1e-7),
        ]
    )
