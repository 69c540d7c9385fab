"""Impute withheld values from a series' own seasonality and the changes in its peer series."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.functions.dates import month_start
from seriesmart.functions.values import MAD_TO_SIGMA, quantised_median, is_finite
from seriesmart.operators.joins import salted_join, with_runtime_stats
from seriesmart.operators.keys import lookup_key, build_series_lookup
from seriesmart.operators.views import CROSS_AREA_KEY, collect_histories
from seriesmart.sources.files import materialize

# Pseudo-count given to the global median change when shrinking a peer group's median towards it.
PRIOR_WEIGHT = 2
# A value this many standard deviations from both neighbours is treated as an error and excluded from interpolation.
SPIKE_DEVIATIONS = 6.0


def estimate_withheld_values(
    monthly_facts: DataFrame,
    series: DataFrame,
    is_holdout: Column | None = None,
    min_known: int = 24,
) -> DataFrame:
    """Return an `estimate` for each withheld month that lies between known values of its series.

    Rows matching `is_holdout` are masked and imputed too, and their true values are returned as `actual`
    for validation. Peers are series with the same measure and sector in other areas.
    """
    is_known = (
        is_finite("data") if is_holdout is None else is_finite("data") & ~is_holdout
    )
    masked = monthly_facts.withColumns(
        {
            "actual": F.when(is_finite("data") & ~is_known, F.col("data")),
            "data": F.when(is_known, F.col("data")),
        }
    )
    peer_groups = build_series_lookup(series).select("series", *CROSS_AREA_KEY)
    histories = materialize(
        lookup_key(collect_histories(masked, "actual"), peer_groups).select(
            "series",
            "month_no",
            "data",
            "actual",
            F.struct(*CROSS_AREA_KEY).alias("kind"),
        )
    )

    @F.pandas_udf("array<double>")
    def impute(
        months: pd.Series,
        data: pd.Series,
        peer_months: pd.Series,
        peer_steps: pd.Series,
    ) -> pd.Series:
        return pd.Series(list(map(_impute_gaps, months, data, peer_months, peer_steps)))

    incomplete = histories.where(
        f"size(array_compact(data)) BETWEEN {min_known} AND size(data) - 1"
    )
    with_peers = salted_join(
        incomplete,
        with_runtime_stats(_peer_log_changes(histories)),
        ["kind"],
        spread_by="series",
    )
    imputed = with_peers.withColumn(
        "estimate", impute("month_no", "data", "peer_months", "peer_steps")
    )
    exploded = imputed.selectExpr(
        "series", "inline(arrays_zip(month_no, actual, estimate))"
    )
    return exploded.where(is_finite("estimate")).select(
        "series", month_start("month_no").alias("date"), "actual", "estimate"
    )


def _peer_log_changes(histories: DataFrame) -> DataFrame:
    """Return each peer group's months and median month-over-month log changes, as two chronological arrays.

    Small groups are shrunk towards the global median; a single-series group uses the global median alone.
    """
    pairs = (
        "arrays_zip(slice(month_no, 2, size(data)), slice(data, 2, size(data)), data)"
    )
    global_median = F.max(F.when(F.isnull("kind"), F.col("step"))).over(
        Window.partitionBy("month_no")
    )
    group_weight = F.expr(f"(n_peers - 1) / (n_peers - 1 + {PRIOR_WEIGHT})")
    return (
        histories.selectExpr("kind", f"inline({pairs}) AS (month_no, value, before)")
        .where("value > 0 AND before > 0")
        .groupingSets([["month_no", "kind"], ["month_no"]], "month_no", "kind")
        .agg(
            quantised_median("ln(value) - ln(before)").alias("step"),
            F.count("*").alias("n_peers"),
        )
        .withColumn(
            "step", group_weight * F.col("step") + (1 - group_weight) * global_median
        )
        .where("kind IS NOT NULL")
        .groupBy("kind")
        .agg(F.sort_array(F.collect_list(F.struct("month_no", "step"))).alias("path"))
        .selectExpr("kind", "path.month_no AS peer_months", "path.step AS peer_steps")
    )


def _impute_gaps(
    months: np.ndarray,
    data: np.ndarray,
    peer_months: np.ndarray | None,
    peer_steps: np.ndarray | None,
) -> np.ndarray:
    """Return imputed values for the interior gaps of one series, and NaN elsewhere."""
    is_known = ~np.isnan(data)
    is_gap = (
        ~is_known & (months > months[is_known][0]) & (months < months[is_known][-1])
    )
    # Treat a few zeros in an otherwise positive series as errors, so they don't prevent the log transform.
    is_positive = np.mean(data[is_known] > 0) > 0.9 and not (data < 0).any()
    fit_mask = data > 0 if is_positive else is_known
    values = np.log(data[fit_mask]) if is_positive else data[fit_mask]
    peer_levels = (
        np.zeros(len(months))
        if peer_months is None
        else np.interp(months, peer_months, peer_steps.cumsum())
    )
    angles = np.outer(months % 12, np.arange(1, 7)) * (np.pi / 6)
    regressors = np.column_stack(
        [months - months[0], peer_levels, np.cos(angles), np.sin(angles[:, :5])]
    )
    fitted = regressors @ _robust_fit(
        np.diff(regressors[fit_mask], axis=0), np.diff(values)
    )
    residuals = values - fitted[fit_mask]
    is_inlier = ~_detect_spikes(residuals)
    imputed = fitted + np.interp(
        months, months[fit_mask][is_inlier], residuals[is_inlier]
    )
    imputed = np.clip(
        imputed, values.min() - np.ptp(values), values.max() + np.ptp(values)
    )
    imputed = np.exp(imputed) if is_positive else imputed
    # Values near the limits of a double overflow in the fit, so fall back to forward fill.
    last_known = data[np.maximum.accumulate(is_known * np.arange(len(data)))]
    return np.where(is_gap, np.where(np.isfinite(imputed), imputed, last_known), np.nan)


def _robust_fit(regressors: np.ndarray, changes: np.ndarray) -> np.ndarray:
    """Fit a Cauchy-weighted ridge regression, shrinking coefficients indistinguishable from noise towards zero."""
    # Some harmonics are unidentifiable from quarterly data, so exclude them.
    norms = np.linalg.norm(regressors, axis=0)
    norms[norms < 1e-9] = np.inf
    scaled = regressors / norms
    residuals = changes
    penalties = np.full(len(norms), 1e-3)
    variance = _robust_std(residuals) ** 2
    for _ in range(3):
        weighted = scaled.T / (1 + residuals**2 / (9 * variance + 1e-11))
        coefficients = np.linalg.solve(
            weighted @ scaled + np.diag(penalties), weighted @ changes
        )
        residuals = changes - scaled @ coefficients
        variance = _robust_std(residuals) ** 2
        penalties = np.clip(variance / (coefficients**2 + 1e-18), 1e-6, 1e6)
    return coefficients / norms


def _robust_std(residuals: np.ndarray) -> float:
    return MAD_TO_SIGMA * np.median(np.abs(residuals))


def _detect_spikes(values: np.ndarray) -> np.ndarray:
    diffs = np.diff(values)
    threshold = SPIKE_DEVIATIONS * _robust_std(diffs)
    prev_diff, next_diff = diffs[:-1], diffs[1:]
    return np.pad(
        (np.minimum(np.abs(prev_diff), np.abs(next_diff)) > threshold)
        & (prev_diff * next_diff < 0),
        1,
    )
