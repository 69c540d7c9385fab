"""Rake the prior-year area-by-sector table to match the current row and column totals.

Given a scaling factor per sector, each area's factor is determined by its total. That leaves one unknown per
sector and date, solved with Newton's method: each iteration is one aggregation over the table, and only a few
sums per month are collected to the driver. Iterative proportional fitting converges to the same estimates,
but can take hundreds of iterations when a value is reported in the wrong unit.
"""

from collections.abc import Sequence
from datetime import date
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.regional.sectors import with_prior_year_base
from seriesmart.sources.files import materialize

TOLERANCE = 1e-10
MAX_ITERATIONS = 100


def rake_sector_table(cells: DataFrame, sectors: Sequence[str]) -> DataFrame:
    """Return each cell's raked `estimate`, for areas that report all `sectors` on that date and a year earlier."""
    pivoted = materialize(_pivot_sectors(cells, sectors))
    fitted = _with_shares(
        pivoted, _fit_scaling_factors(pivoted, len(sectors)), len(sectors)
    )
    estimates = (
        F.struct(F.lit(code), f"data_{i}", F.expr(f"total * share_{i}"))
        for i, code in enumerate(sectors)
    )
    structs = (
        estimate.cast("struct<sector_code: string, data: double, estimate: double>")
        for estimate in estimates
    )
    return fitted.select("date", "area_code", F.inline(F.array(*structs)))


def _pivot_sectors(cells: DataFrame, sectors: Sequence[str]) -> DataFrame:
    # Repartition by area so that the lag window and the aggregation share one shuffle.
    with_base = with_prior_year_base(
        cells.filter(F.col("sector_code").isin(*sectors)).repartition("area_code")
    )
    columns = [
        F.max(F.when(F.col("sector_code") == sector, F.col(name))).alias(f"{name}_{i}")
        for i, sector in enumerate(sectors)
        for name in ("data", "base")
    ]
    wide = with_base.groupBy("date", "area_code").agg(
        *columns, F.sum("data").alias("total"), F.count("*").alias("n")
    )
    return wide.filter(f"n = {len(sectors)}")


def _with_shares(
    pivoted: DataFrame, factors: dict[date, np.ndarray] | None, n_sectors: int
) -> DataFrame:
    """Add each sector's share of the scaled base values, keeping only the dates in `factors`.

    If `factors` is None, keep all dates and use the unscaled base values.
    """
    indices = range(n_sectors)
    if factors is None:
        scaled = pivoted.withColumn("factor", F.array_repeat(F.lit(1.0), n_sectors))
    else:
        factor_data = {
            "date": pa.array(list(factors), pa.date32()),
            "factor": pa.array(list(factors.values()), pa.list_(pa.float64())),
        }
        scaled = pivoted.join(
            F.broadcast(pivoted.sparkSession.createDataFrame(pa.table(factor_data))),
            "date",
        )
    total_sql = " + ".join(f"base_{i} * factor[{i}]" for i in indices)
    return scaled.selectExpr(
        "*", *(f"base_{i} * factor[{i}] / ({total_sql}) AS share_{i}" for i in indices)
    )


def _fit_scaling_factors(pivoted: DataFrame, n_sectors: int) -> dict[date, np.ndarray]:
    indices = range(n_sectors)
    sums = [
        F.expr(f"array({', '.join(terms)})")
        for terms in (
            [f"sum(data_{i})" for i in indices],
            [f"sum(total * share_{i})" for i in indices],
            [
                f"sum(total * share_{i} * share_{j})"
                for i, j in combinations(indices, 2)
            ],
        )
    ]
    converged: dict[date, np.ndarray] = {}
    pending = None
    for _ in range(MAX_ITERATIONS):
        sums_by_date = (
            _with_shares(pivoted, pending, n_sectors)
            .groupBy("date")
            .agg(*sums)
            .collect()
        )
        factors_by_date, pending = pending or {}, {}
        for period, target, fitted, cross_terms in sums_by_date:
            factors = factors_by_date.get(period, np.ones(n_sectors))
            if np.allclose(fitted, target, rtol=TOLERANCE, atol=0):
                converged[period] = factors
            else:
                pending[period] = factors * np.exp(
                    _newton_step(np.array(target), np.array(fitted), cross_terms)
                )
        if not pending:
            return converged
    raise ArithmeticError(f"raking did not settle for {sorted(pending)}")


def _newton_step(
    target: np.ndarray, fitted: np.ndarray, cross_terms: Sequence[float]
) -> np.ndarray:
    """Return the Newton step for the log factors, damped so that it improves the fit from any starting point."""
    coupling = np.zeros((len(target), len(target)))
    coupling[np.triu_indices(len(target), 1)] = cross_terms
    coupling += coupling.T
    hessian = np.diag(coupling.sum(axis=1)) - coupling
    # Only the ratios between factors matter, so hold the largest sector's factor fixed.
    free_mask = np.arange(len(target)) != target.argmax()
    step = np.zeros(len(target))
    step[free_mask] = np.linalg.solve(
        hessian[np.ix_(free_mask, free_mask)], (target - fitted)[free_mask]
    )
    step_range = np.ptp(step)
    return step * np.log1p(step_range) / step_range if step_range else step
