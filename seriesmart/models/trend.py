"""Hodrick-Prescott trend estimation over a series' full range, including endpoints and missing months."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.functions.dates import month_start
from seriesmart.functions.values import nan_to_null
from seriesmart.models.arrays import align_to_calendar, group_by_length
from seriesmart.operators.views import collect_histories

# The conventional smoothing parameter (lambda) for monthly data.
MONTHLY_SMOOTHING = 14400.0


def smooth_trend(
    points: DataFrame, smoothing: float = MONTHLY_SMOOTHING, min_points: int = 24
) -> DataFrame:
    """Return one row per month from each series' first point to its last, with `data` (null if missing) and `trend`.

    The trend minimises the sum of squared residuals plus `smoothing` times the sum of its squared second
    differences.
    """

    @F.pandas_udf("data array<double>, trend array<double>")
    def fit(months: pd.Series, data: pd.Series) -> pd.DataFrame:
        first_months = np.array([series_months[0] for series_months in months])
        spans = (
            np.array([series_months[-1] for series_months in months]) - first_months + 1
        )
        fitted = [None] * len(months)
        for rows in group_by_length(spans):
            values = align_to_calendar(
                months.iloc[rows],
                data.iloc[rows],
                first_months[rows],
                spans[rows].max(),
            )
            trends = _solve_pentadiagonal(values, spans[rows], smoothing)
            for row, series_values, trend in zip(rows, values, trends, strict=True):
                fitted[row] = (series_values[: spans[row]], trend[: spans[row]])
        return pd.DataFrame(fitted, columns=["data", "trend"])

    histories = collect_histories(points).where(f"size(data) >= {min_points}")
    fitted = histories.select(
        "series", F.expr("month_no[0] AS first"), fit("month_no", "data").alias("fit")
    )
    exploded = fitted.selectExpr(
        "series", "first", "posexplode(arrays_zip(fit.data, fit.trend)) AS (i, month)"
    )
    data = nan_to_null("month.data").alias("data")
    return exploded.select(
        "series", month_start("first + i").alias("date"), data, "month.trend"
    )


def _solve_pentadiagonal(
    values: np.ndarray, spans: np.ndarray, smoothing: float
) -> np.ndarray:
    """Solve each row's pentadiagonal normal equations in linear time by vectorized Gaussian elimination."""
    width = values.shape[1]
    means = np.nanmean(values, axis=1)
    month = np.arange(width + 2)[:, None]
    # penalty[t] is the weight of the second difference over months t, t + 1 and t + 2.
    penalty = smoothing * (month + 2 < spans)
    penalty_lag1 = np.roll(penalty, 1, axis=0)
    penalty_lag2 = np.roll(penalty, 2, axis=0)
    centred = np.pad(values.T - means, ((0, 2), (0, 0)))
    diagonal = (
        (~np.isnan(centred) | (month >= spans))
        + penalty
        + 4 * penalty_lag1
        + penalty_lag2
    )
    off_diag1 = -2 * (penalty + penalty_lag1)
    off_diag2 = penalty
    solution = np.nan_to_num(centred)
    for t in range(width):
        factor1 = off_diag1[t] / diagonal[t]
        factor2 = off_diag2[t] / diagonal[t]
        diagonal[t + 1] -= factor1 * off_diag1[t]
        off_diag1[t + 1] -= factor1 * off_diag2[t]
        diagonal[t + 2] -= factor2 * off_diag2[t]
        solution[t + 1] -= factor1 * solution[t]
        solution[t + 2] -= factor2 * solution[t]
    for t in reversed(range(width)):
        solution[t] = (
            solution[t]
            - off_diag1[t] * solution[t + 1]
            - off_diag2[t] * solution[t + 2]
        ) / diagonal[t]
    return np.ascontiguousarray((solution[:width] + means).T)
