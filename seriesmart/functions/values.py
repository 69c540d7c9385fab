"""Column expressions for observation values and error messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders that sources use for withheld values.
WITHHELD_MARKERS = ("", "-", "NaN")

DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
ACCESS_KEY_PATTERN = r"(?i)(key=)[^&\s]+"
MASK = "***"

# Scale factor from median absolute deviation to standard deviation, assuming a normal distribution.
MAD_TO_SIGMA = 1.4826
# Values with a range below this are treated as constant: their correlation would be floating-point noise.
FLAT_SPAN = 1e-9


def nan_to_null(column: str) -> Column:
    """Replace NaN with null. Spark treats NaN as unequal to every number, which would register as a revision."""
    return F.expr(f"nanvl({column}, NULL)")


def is_finite(column: str) -> Column:
    """Check whether a value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.expr(f"abs({column}) < double('inf')")


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinity with null, as in a SQL database."""
    return F.when(is_finite(column), F.col(column))


def parse_number(column: str) -> Column:
    """Trim spaces and cast to double, returning null unless the string is a plain decimal number."""
    text = F.trim(column)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def is_withheld(column: str) -> Column:
    """Check whether a raw value is null or a placeholder for a withheld value."""
    return F.coalesce(F.trim(column), F.lit("")).isin(*WITHHELD_MARKERS)


def mask_credentials(column: str) -> Column:
    """Redact the value after `key=`, since clients include request URLs in error messages."""
    return F.regexp_replace(column, ACCESS_KEY_PATTERN, f"$1{MASK}")


def median_of_sorted(array: str) -> Column:
    """Return the median of a sorted array, averaging the two middle elements if its length is even."""
    return F.expr(
        f"(get({array}, int((size({array}) - 1) / 2)) + get({array}, int(size({array}) / 2))) / 2"
    )


def quantised_median(log_change: str) -> Column:
    """Compute the group median of any finite log changes to four decimals (four digits for magnitudes above 1).

    Quantisation bounds the aggregation state at 160,000 counters per group regardless of row count. Unlike a
    quantile sketch, the result is independent of row order.
    """
    return F.expr(f"sinh(median(int(rint(asinh({log_change}) * 1e4))) / 1e4)")
