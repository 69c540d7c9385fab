from datetime import date, datetime, timedelta, timezone

import pytest

from seriesmart.runs import Run, YearRange

TODAY = date(2015, 6, 1)


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        (None, None, (2014, 2015)),
        (1990, 2015, (1990, 2000)),
        (2005, 2015, (2005, 2015)),
        (2004, None, (2004, 2014)),
        (2010, 2010, (2010, 2010)),
    ],
)
def test_permitted_year_range_applies_defaults_and_max_span(start, end, expected):
    assert YearRange.permitted(TODAY, start, end) == YearRange(*expected)


@pytest.mark.parametrize(
    ("start", "end"),
    [(1989, 1995), (2015, 2015), (2010, 2016), (2010, 2005), (None, 2000)],
)
def test_invalid_year_ranges_are_rejected(start, end):
    with pytest.raises(ValueError, match="year"):
        YearRange.permitted(TODAY, start, end)


def test_windows_cover_every_year_once():
    windows = [(window.start, window.end) for window in YearRange(1990, 2024).windows()]
    assert windows == [(1990, 2000), (2001, 2011), (2012, 2022), (2023, 2024)]


def test_run_id_and_date_use_utc():
    run = Run.at(datetime(2024, 1, 1, 1, tzinfo=timezone(timedelta(hours=2))))
    assert (run.run_id, run.today) == (20231231230000, date(2023, 12, 31))
    assert Run.from_json(run.to_json()) == run


def test_run_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        Run(1, datetime(2024, 1, 1))
