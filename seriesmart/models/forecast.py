"""Twelve-month forecasts from a robust seasonal random walk with damped drift, fitted on the log scale."""

import math
from datetime import date
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.functions.dates import to_month_no, month_start
from seriesmart.functions.values import MAD_TO_SIGMA, nan_to_null
from seriesmart.models.arrays import align_to_calendar, group_by_length
from seriesmart.operators.views import collect_histories

HORIZON = 12
MIN_CONSECUTIVE_MONTHS = 36
# Seasonality changes over time, so weights in the seasonal estimate decay by this factor per year.
YEARLY_DISCOUNT = 0.9
DRIFT_DAMPING = 0.97

RESULT_COLUMNS = ("actual", "forecast", "lower_bound", "upper_bound")


def forecast_series(points: DataFrame, start: date, coverage: float = 0.8) -> DataFrame:
    """Forecast twelve months from `start`, with prediction intervals, using all earlier positive points.

    Series missing any of the previous 36 months are dropped. Points on or after `start` are used only for `actual`.
    """
    origin = to_month_no(start)
    quantile = NormalDist().inv_cdf((1 + coverage) / 2)

    @F.pandas_udf(", ".join(f"{name} array<double>" for name in RESULT_COLUMNS))
    def fit(months: pd.Series, data: pd.Series) -> pd.DataFrame:
        history_lengths = np.array(
            [
                12 * math.ceil((origin - series_months[0]) / 12)
                for series_months in months
            ]
        )
        results = np.empty((len(RESULT_COLUMNS), len(months), HORIZON))
        for rows in group_by_length(history_lengths):
            n_train = history_lengths[rows].max()
            values = align_to_calendar(
                months.iloc[rows], data.iloc[rows], origin - n_train, n_train + HORIZON
            )
            mean, stderr = _extrapolate(np.log(values[:, :n_train]))
            results[:, rows] = values[:, n_train:], *(
                np.exp(mean + sign * quantile * stderr) for sign in (0, -1, 1)
            )
        return pd.DataFrame(dict(zip(RESULT_COLUMNS, map(list, results), strict=True)))

    valid_points = points.where(f"data > 0 AND month_no < {origin + HORIZON}")
    recent_months_expr = f"filter(month_no, month -> month BETWEEN {origin - MIN_CONSECUTIVE_MONTHS} AND {origin - 1})"
    eligible_histories = collect_histories(valid_points).where(
        f"size({recent_months_expr}) = {MIN_CONSECUTIVE_MONTHS}"
    )
    fitted = eligible_histories.select(
        "series", fit("month_no", "data").alias("fit")
    ).select("series", "fit.*")
    exploded = fitted.select(
        "series", F.posexplode(F.arrays_zip(*RESULT_COLUMNS)).alias("i", "month")
    )
    result_cols = (nan_to_null(f"month.{name}").alias(name) for name in RESULT_COLUMNS)
    return exploded.select(
        "series", month_start(f"{origin} + i").alias("date"), *result_cols
    )


def _extrapolate(log_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the next twelve forecasts and their standard errors for each row. Rows must span whole years."""
    diffs = np.diff(log_values, axis=1, prepend=np.nan).reshape(len(log_values), -1, 12)
    abs_seasonal_diffs = np.abs(np.diff(diffs, axis=1)).reshape(len(log_values), -1)
    noise = (
        MAD_TO_SIGMA
        * np.nanmedian(abs_seasonal_diffs, axis=1, keepdims=True)
        / np.sqrt(2)
    )
    seasonal = _estimate_seasonality(diffs, noise)
    adjusted = log_values - np.tile(seasonal, diffs.shape[1])
    drift = np.nanmedian(adjusted[:, 3:] - adjusted[:, :-3], axis=1, keepdims=True) / 3
    # The median of the last three months is robust to one outlier; the latest value adds a bounded correction.
    level = np.median(adjusted[:, -3:] + drift * [2, 1, 0], axis=1, keepdims=True)
    level += np.clip(adjusted[:, -1:] - level, -2 * noise, 2 * noise) / 2
    horizons = np.arange(1, HORIZON + 1)
    mean = level + seasonal + drift * np.cumsum(DRIFT_DAMPING**horizons)
    # Only the share of monthly variance that persists after three months accumulates over the horizon.
    lag1_var, lag3_var = (_change_variance(adjusted, drift, lag) for lag in (1, 3))
    return mean, np.sqrt(
        noise**2 + np.clip((lag3_var - lag1_var) / 2, 0, lag1_var) * (horizons - 1)
    )


def _change_variance(adjusted: np.ndarray, drift: np.ndarray, lag: int) -> np.ndarray:
    abs_residuals = np.abs(adjusted[:, lag:] - adjusted[:, :-lag] - lag * drift)
    return (MAD_TO_SIGMA * np.nanmedian(abs_residuals, axis=1, keepdims=True)) ** 2


def _estimate_seasonality(diffs: np.ndarray, noise: np.ndarray) -> np.ndarray:
    """Estimate monthly seasonal offsets, shrinking each harmonic according to its signal-to-noise ratio."""
    monthly_change = np.nanmedian(diffs, axis=1)
    clip_limit = 1.5 * noise[:, :, None]
    weights = (
        ~np.isnan(diffs) * YEARLY_DISCOUNT ** np.arange(diffs.shape[1])[::-1, None]
    )
    weights /= weights.sum(axis=1, keepdims=True)
    monthly_change += np.nansum(
        weights * np.clip(diffs - monthly_change[:, None], -clip_limit, clip_limit),
        axis=1,
    )
    harmonics = np.fft.rfft(monthly_change, axis=1)
    harmonics[:, 0] = 0
    power = np.abs(harmonics) ** 2
    noise_power = noise**2 * (weights**2).sum(axis=(1, 2))[:, None]
    gain = np.divide(
        power - noise_power, power, out=np.zeros_like(power), where=power > noise_power
    )
    return np.cumsum(np.fft.irfft(harmonics * gain, 12, axis=1), axis=1)
