"""Conversions between Spark array columns (one row per series) and NumPy matrices."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from seriesmart.functions.evaluation import evaluate_once
from seriesmart.functions.values import FLAT_SPAN

POINTS_PER_GROUP = 1 << 16


def group_by_length(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield row indices batched by similar length, so that one long series does not force padding on all the others."""
    size_classes = np.ceil(np.log2(lengths)).astype(int)
    for size_class in np.unique(size_classes):
        rows = np.flatnonzero(size_classes == size_class)
        group_size = max(POINTS_PER_GROUP >> size_class, 1)
        yield from np.split(rows, range(group_size, len(rows), group_size))


def align_to_calendar(
    months: pd.Series, values: pd.Series, start_month: np.ndarray | int, width: int
) -> np.ndarray:
    """Build a matrix with one row per series and one column per month from `start_month`. Missing values are NaN."""
    rows = np.repeat(np.arange(len(months)), months.map(len))
    columns = (
        np.concatenate(months.to_numpy())
        - np.broadcast_to(start_month, len(months))[rows]
    )
    matrix = np.full((len(months), width), np.nan)
    matrix[rows, columns] = np.concatenate(values.to_numpy())
    return matrix


def normalized_growth_vectors(histories: DataFrame, months: int) -> DataFrame:
    """Return each gap-free history's log growth rates over `months` as a zero-mean, unit-length `vector`.

    The dot product of two such vectors is their correlation. Series with constant growth are dropped.
    """
    length_expr = f"size(data) - {months}"
    growth_expr = f"zip_with(slice(data, {months + 1}, {length_expr}), slice(data, 1, {length_expr}), (a, b) -> ln(a / b))"
    return (
        histories.withColumn("vector", evaluate_once(growth_expr))
        .where(f"array_max(vector) - array_min(vector) > {FLAT_SPAN}")
        .withColumn(
            "mean",
            evaluate_once(
                "aggregate(vector, 0D, (total, x) -> total + x) / size(vector)"
            ),
        )
        .withColumn("vector", evaluate_once("transform(vector, x -> x - mean)"))
        .transform(to_unit_length)
    )


def to_unit_length(rows: DataFrame) -> DataFrame:
    """L2-normalize each series' `vector`, dropping zero vectors."""
    norm_expr = "sqrt(aggregate(vector, 0D, (total, x) -> total + x * x))"
    nonzero_vectors = rows.withColumn("norm", evaluate_once(norm_expr)).where(
        "norm > 0"
    )
    return nonzero_vectors.selectExpr(
        "series", "transform(vector, x -> x / norm) AS vector"
    )
