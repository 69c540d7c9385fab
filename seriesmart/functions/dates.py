"""Date and time expressions, all independent of the session time zone."""

from datetime import date

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

ISO_DATE_FORMAT = "yyyy-MM-dd"
ISO_DATE_PATTERN = r"\A\d{4}-\d{2}-\d{2}\z"


def parse_date(column: str, pattern: str = ISO_DATE_FORMAT) -> Column:
    """Parse a date string, returning null unless it is valid and exactly matches the Spark datetime `pattern`."""
    text = F.col(column)
    if pattern == ISO_DATE_FORMAT:
        return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))
    return F.try_to_date(text, pattern)


def date_parts(column: str) -> dict[str, Column]:
    """Extract the year, month number and full English month name from a date."""
    return {
        "year": F.year(column),
        "month": F.month(column),
        "month_name": F.date_format(column, "MMMM"),
    }


def month_no(column: str) -> Column:
    """Return the number of months since year 0, so month differences can be computed by subtraction."""
    return F.expr(f"year({column}) * 12 + month({column}) - 1")


def to_month_no(day: date) -> int:
    """Convert a Python date to its `month_no`."""
    return day.year * 12 + day.month - 1


def month_start(month_no_expr: str) -> Column:
    """Return the first day of the month, given a SQL expression for its `month_no`."""
    return F.expr(f"add_months(DATE '0001-01-01', {month_no_expr} - 12)")


def lag_months(column: str, months: int, month_window: WindowSpec) -> Column:
    """Return the value exactly `months` months earlier, or null. The window must be ordered by `month_no`."""
    return F.max(column).over(month_window.rangeBetween(-months, -months))


def truncate_to_utc_hour(column: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.expr(
        f"timestamp_seconds(unix_seconds({column}) - pmod(unix_seconds({column}), 3600))"
    )
