"""Prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expression: Column | str) -> Column:
    """Wrap an expression in a single-row generator, for use in `withColumn` or `select`.

    The optimizer inlines a regular column's expression into every downstream filter on it, so a JSON parse or
    array sort would run several times per row. Generator outputs are not inlined.
    """
    return F.stack(
        F.lit(1), F.expr(expression) if isinstance(expression, str) else expression
    )
