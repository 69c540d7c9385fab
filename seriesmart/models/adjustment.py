"""Seasonal adjustment using a structural time series model with jointly estimated components.

Each series, log-transformed if positive, is modelled as the sum of a local linear trend, time-varying seasonality,
calendar effects, additive outliers, level shifts and noise. A Kalman smoother iterates over the observed dates, so
a full series of any length is fitted in linear time, and gaps and quarterly series need no special handling.
Variances are selected one at a time by likelihood, which avoids seasonally adjusting non-seasonal series. Outliers
and level shifts are selected by their t-values.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.functions.dates import month_start
from seriesmart.functions.values import MAD_TO_SIGMA
from seriesmart.models.arrays import group_by_length
from seriesmart.models.kalman import LEVEL, SLOPE, StateSpace
from seriesmart.operators.views import collect_histories

# Initial variance and alternative candidates for each stochastic component. Only their ratios matter.
VARIANCES = {
    "fast_season": (1e4, (1.0, 1e-3)),
    "slow_season": (1e4, (10.0, 1e-3)),
    "moving_season": (1e-5, (0.01, 0.2)),
    "calendar": (1e-4, (1.0,)),
    "slope": (0.1, (1e-4, 2.0)),
    "level": (1.0, (0.01,)),
    "noise": (1.0, (0.1, 5.0)),
}
# Diffuse prior variances for the initial level and slope, and for the size of an outlier or level shift.
DIFFUSE, BREAK = 1e5, 1e8
CRITICAL_T = 5.0
# Breaks more than this many points apart are nearly independent and can be accepted in the same pass.
BREAK_WINDOW = 24

# State vector layout: level, slope, cosine and sine terms for six harmonics, and two calendar effects.
HARMONICS = np.repeat(np.arange(1, 7), 2)[:, None]
SEASON = slice(2, 14)
SLOW_SEASON = slice(2, 6)
FAST_SEASON = slice(6, 14)
CALENDAR = slice(14, 16)

COMPONENTS = ("trend", "seasonal", "calendar", "level_shift", "outlier", "adjusted")
FLAGS = ("is_multiplicative", "is_modelled")


class Batch(NamedTuple):
    """Series stacked along the last axis of each array. `breaks[0]` flags outliers and `breaks[1]` level shifts."""

    values: np.ndarray
    gaps: np.ndarray
    design: np.ndarray
    variances: np.ndarray
    breaks: np.ndarray

    def only(self, indices: np.ndarray) -> "Batch":
        return Batch(*(array.take(indices, axis=-1) for array in self))

    def model(self) -> StateSpace:
        variance = dict(zip(VARIANCES, self.variances, strict=True))
        state_var = np.zeros_like(self.design)
        state_var[:, LEVEL] = variance["level"] * self.gaps + BREAK * self.breaks[1]
        # Low-frequency seasonal harmonics get more process noise than high-frequency ones.
        state_var[:, SEASON] = (variance["moving_season"] * self.gaps)[
            :, None
        ] / HARMONICS**2
        state_var[0, LEVEL], state_var[0, SLOPE], state_var[0, CALENDAR] = (
            DIFFUSE,
            DIFFUSE / 144,
            variance["calendar"],
        )
        state_var[0, SLOW_SEASON], state_var[0, FAST_SEASON] = (
            variance["slow_season"],
            variance["fast_season"],
        )
        return StateSpace(
            self.gaps,
            self.design,
            variance["noise"] + BREAK * self.breaks[0],
            state_var,
            variance["slope"],
        )


def model_based_adjustment(points: DataFrame, min_years: int = 3) -> DataFrame:
    """Return each point with its components and seasonally `adjusted` value.

    `seasonal`, `calendar`, `level_shift` and `outlier` are factors if `is_multiplicative` is true, and additive
    terms otherwise. The trend includes level shifts. As in official statistics, `adjusted` removes only seasonal
    and calendar effects. Seasonality cannot be distinguished from noise in a series shorter than `min_years`, so
    `is_modelled` is false, the trend and adjusted values equal the input, and the other components are neutral.
    """

    @F.pandas_udf(
        ", ".join(
            [
                *(f"{flag} boolean" for flag in FLAGS),
                *(f"{name} array<double>" for name in COMPONENTS),
            ]
        )
    )
    def fit(months: pd.Series, data: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            _adjust(list(months), list(data), min_years), columns=[*FLAGS, *COMPONENTS]
        )

    fitted = (
        collect_histories(points)
        .withColumn("fit", fit("month_no", "data"))
        .select("series", "month_no", "data", "fit.*")
    )
    exploded = fitted.select(
        "series", *FLAGS, F.inline(F.arrays_zip("month_no", "data", *COMPONENTS))
    )
    return exploded.select(
        "series", month_start("month_no").alias("date"), "data", *COMPONENTS, *FLAGS
    )


def _adjust(
    months: list[np.ndarray], data: list[np.ndarray], min_years: int
) -> list[tuple]:
    is_log_scale = [
        np.mean(series > 0) > 0.9 and not (series < 0).any() for series in data
    ]
    # Replace occasional zeros with a very small value, which the model then treats as an outlier.
    values = [
        (
            np.log(np.where(series > 0, series, np.median(series) / 1e3))
            if use_log
            else series
        )
        for series, use_log in zip(data, is_log_scale, strict=True)
    ]
    is_modelled = [
        len(dates) >= 4 * min_years and dates[-1] - dates[0] >= 12 * min_years - 3
        for dates in months
    ]
    components = [np.outer([1, 0, 0, 0, 0], series) for series in values]
    modelled_rows = np.flatnonzero(is_modelled)
    for rows in group_by_length(np.array([len(values[row]) for row in modelled_rows])):
        decomposed = _decompose(
            *(
                [arrays[row] for row in modelled_rows[rows]]
                for arrays in (months, values)
            )
        )
        for column, row in enumerate(modelled_rows[rows]):
            components[row] = np.ascontiguousarray(
                decomposed[:, : len(values[row]), column]
            )
    return list(map(_to_original_scale, is_log_scale, is_modelled, data, components))


def _to_original_scale(
    on_logs: bool, is_modelled: bool, data: np.ndarray, parts: np.ndarray
) -> tuple:
    _, seasonal, calendar, _, outlier = parts
    if not on_logs:
        return False, is_modelled, *parts, data - seasonal - calendar
    return (
        True,
        is_modelled,
        *np.exp(parts[:4]),
        np.exp(outlier) * (data > 0),
        data / np.exp(seasonal + calendar),
    )


def _build_batch(months: list[np.ndarray], values: list[np.ndarray]) -> Batch:
    lengths = np.array([len(series_months) for series_months in months])
    steps = np.arange(lengths.max())[:, None]
    observed = steps < lengths
    flat_indices = np.minimum(steps, lengths - 1) + lengths.cumsum() - lengths
    dates = np.concatenate(months).astype(np.int64)[flat_indices]
    gaps = np.diff(dates, axis=0, prepend=dates[:1])
    period = np.where((gaps % 3).any(axis=0), 1, 3)
    fourier_basis = np.cos(
        np.arange(12) * HARMONICS * (np.pi / 6)
        - np.arange(12)[:, None] % 2 * (np.pi / 2)
    )
    seasonal_terms = fourier_basis[:, dates % 12] * (HARMONICS <= 6 // period)[:, None]
    design = np.stack(
        [observed, 0 * observed, *seasonal_terms, *_calendar_regressors(dates, period)],
        axis=1,
    )
    variances = np.outer(
        [initial for initial, _ in VARIANCES.values()], np.ones(len(months))
    )
    padded = np.concatenate(values)[flat_indices] * observed
    no_breaks = np.zeros((2, *dates.shape), bool)
    return Batch(
        padded, gaps.astype(float), design * observed[:, None], variances, no_breaks
    )


def _calendar_regressors(
    months: np.ndarray, period: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the working-day (weekdays versus weekend days) and mean-centred leap-year regressors for each period."""
    first_month = (months - 12 * 1970).astype("datetime64[M]")
    start = first_month.astype("datetime64[D]")
    end = (first_month + period).astype("datetime64[D]")
    days = (end - start).astype(float)
    weekdays = np.busday_count(start, end)
    months_to_february = (1 - months) % 12
    february_days = (first_month + months_to_february + 1).astype("datetime64[D]") - (
        first_month + months_to_february
    )
    leap_day = (months_to_february < period) * (february_days.astype(float) - 28.25)
    return (weekdays - 2.5 * (days - weekdays)) / 3, leap_day


def _decompose(months: list[np.ndarray], values: list[np.ndarray]) -> np.ndarray:
    """Decompose each series into trend, seasonal, calendar, level shift and outlier components.

    Large outliers are detected first so that they do not dominate the variance estimates.
    """
    medians = np.array([np.median(series) for series in values])
    batch = _build_batch(
        months,
        [series - median for series, median in zip(values, medians, strict=True)],
    )
    batch = _detect_breaks(_estimate_variances(_detect_breaks(batch)))
    model = batch.model()
    smoothed = model.smooth(batch.values)
    effects = model.states(smoothed) * batch.design
    outliers, level_shifts = (
        BREAK * batch.breaks * [smoothed.noise_pull, smoothed.state_pull[:, LEVEL]]
    )
    seasonal = effects[:, SEASON].sum(axis=1)
    calendar = effects[:, CALENDAR].sum(axis=1)
    return np.array(
        [
            medians + effects[:, LEVEL],
            seasonal,
            calendar,
            level_shifts.cumsum(axis=0),
            outliers,
        ]
    )


def _estimate_variances(batch: Batch) -> Batch:
    best_deviance = batch.model().deviance(batch.values)
    for component, (_, candidates) in enumerate(VARIANCES.values()):
        for variance in candidates:
            trial = batch.variances.copy()
            trial[component] = variance
            deviance = batch._replace(variances=trial).model().deviance(batch.values)
            batch = batch._replace(
                variances=np.where(deviance < best_deviance, trial, batch.variances)
            )
            best_deviance = np.minimum(best_deviance, deviance)
    return batch


def _detect_breaks(batch: Batch) -> Batch:
    """Reset the breaks, then flag the strongest outliers and level shifts and refit until no significant ones remain.

    A large break can mask itself by inflating the noise estimate, so the estimate is capped at its pre-reset value.
    """
    _, initial_noise = _break_scores(batch)
    batch, active_series = batch._replace(
        breaks=np.zeros_like(batch.breaks)
    ), np.arange(batch.values.shape[1])
    while len(active_series):
        scores, noise = _break_scores(batch.only(active_series))
        new_breaks = _strongest_break_mask(scores) & (
            scores > CRITICAL_T * np.minimum(noise, initial_noise[active_series])
        )
        batch.breaks[..., active_series] |= new_breaks
        active_series = active_series[new_breaks.any(axis=(0, 1))]
    return batch


def _break_scores(batch: Batch) -> tuple[np.ndarray, np.ndarray]:
    """Return test statistics for an additional outlier or level shift at each point, and their null scale per series."""
    smoothed = batch.model().smooth(batch.values)
    observed = batch.design[:, LEVEL] > 0
    information = np.array([smoothed.noise_information, smoothed.level_information])
    # A level shift needs two points on each side to be distinguishable from an outlier.
    is_candidate = (
        np.array([observed, np.pad(observed[3:], ((2, 1), (0, 0)))])
        & (information > 1e-6)
        & ~batch.breaks
    )
    smoothing_errors = np.abs([smoothed.noise_pull, smoothed.state_pull[:, LEVEL]])
    scores = smoothing_errors / np.sqrt(np.where(is_candidate, information, np.inf))
    medians = np.ma.median(
        np.ma.array(scores, mask=~is_candidate).reshape(-1, observed.shape[1]), axis=0
    ).filled(0)
    return scores, np.maximum(
        MAD_TO_SIGMA * medians, 1e-4 * batch.values.std(axis=0, where=observed)
    )


def _strongest_break_mask(scores: np.ndarray) -> np.ndarray:
    padded = np.pad(scores.max(axis=0), ((BREAK_WINDOW, BREAK_WINDOW), (0, 0)))
    is_local_max = (
        sliding_window_view(padded, 2 * BREAK_WINDOW + 1, axis=0).argmax(axis=2)
        == BREAK_WINDOW
    )
    is_strongest_type = np.arange(2)[:, None, None] == scores.argmax(axis=0)
    # A large outlier inflates scores for the same month in other years, so defer much smaller scores to the next pass.
    return is_local_max & is_strongest_type & (scores > scores.max(axis=(0, 1)) / 2)
