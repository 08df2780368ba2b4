"""Adjust national monthly totals for non-reporting facilities.

Per country and element, a value is modelled as a unit factor times a month factor, fitted to match
the marginal totals of every unit and month. The unit factors follow directly from the month factors,
so only the month factors are optimised, using a damped Newton method.

Units that reported in the same months are interchangeable and are merged into one *pattern*. Patterns
are packed into blocks of bounded size. A single-block fit is solved within one task; a multi-block fit
takes one pass over its blocks per Newton step.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    col,
    collect_list,
    count,
    expr,
    pandas_udf,
    posexplode,
    size,
    sort_array,
    struct,
)

from tallyward.functions import periods
from tallyward.operators.series import join_country_names
from tallyward.operators.skew import skew_aware_join
from tallyward.runtime.scratch import stage
from tallyward.runtime.workers import register_pickle_by_value

register_pickle_by_value(__name__)

_FIT_KEY = ["country_name", "element_uid"]
_BLOCK_COLUMNS = ["pattern_months", "pattern_sizes", "pattern_totals"]
_TOLERANCE = 1e-10
_EPSILON = 1e-13
# Limit on consecutive iterations without improvement. Most fits converge in about five iterations in total.
_MAX_STALLED_ITERATIONS = 50


class ConvergenceError(ArithmeticError):
    """Raised when the fitted totals fail to converge to the reported totals."""


class _ConvergenceTracker:
    """Track the error across iterations and raise `ConvergenceError` if it stalls or is non-finite."""

    def __init__(self):
        self.least, self.idle_steps = np.inf, 0

    def is_reached(self, error: float) -> bool:
        self.idle_steps = 0 if error < self.least else self.idle_steps + 1
        self.least = min(self.least, error)
        if not np.isfinite(error) or self.idle_steps > _MAX_STALLED_ITERATIONS:
            raise ConvergenceError(
                f"The fit stalled with a monthly total off by a share of {self.least:.3g}."
            )
        return error <= _TOLERANCE


def adjust_volumes_for_nonreporting(
    series: DataFrame, units: DataFrame, block_size: int = 50_000
) -> DataFrame:
    """Return the reported total and the total with gaps imputed, per country, additive element and month.

    Only positive values are used. A gap is a month with no value between a unit's first and last positive value.
    A fit that cannot converge, for example due to an infinite value, fails the job with `ConvergenceError`.
    """
    timelines = stage(_build_timelines(series, units))
    fits = _fit_month_factors(timelines, block_size)
    exposure_expr = "aggregate(used.month, 0D, (so_far, m) -> so_far + factors[int(array_position(calendar, m)) - 1])"
    gaps = (
        skew_aware_join(timelines.where("size(gaps) > 0"), fits, _FIT_KEY, "inner")
        .selectExpr(
            *_FIT_KEY, "gaps", f"try_divide(total, {exposure_expr}) AS unit_factor"
        )
        .selectExpr(*_FIT_KEY, "unit_factor", "explode(gaps) AS month")
        .groupBy(*_FIT_KEY, "month")
        .agg(count("*").alias("gap_count"), F.sum("unit_factor").alias("absent_size"))
    )
    return (
        fits.selectExpr(
            *_FIT_KEY,
            "inline(arrays_zip(calendar, targets, factors)) AS (month, reported_total, factor)",
        )
        .join(gaps, [*_FIT_KEY, "month"], "left")
        .withColumn("period_start", periods.month_start("month"))
        .selectExpr(
            *_FIT_KEY,
            "period_start",
            "reported_total",
            "coalesce(gap_count, 0) AS gap_count",
            "reported_total + coalesce(factor * absent_size, 0) AS adjusted_total",
        )
    )


def _build_timelines(series: DataFrame, units: DataFrame) -> DataFrame:
    """Build one row per series with its positive monthly values (`used`), their `total` and its `gaps`."""
    return (
        join_country_names(series.where("is_additive"), units)
        .groupBy("unit_uid", *_FIT_KEY)
        .agg(sort_array(collect_list(struct("month", "month_value"))).alias("points"))
        .selectExpr(
            *_FIT_KEY,
            "points",
            "filter(points, point -> point.month_value > 0) AS used",
        )
        .where("size(used) > 0")
        .selectExpr(
            *_FIT_KEY,
            "used",
            "aggregate(used.month_value, 0D, (so_far, value) -> so_far + value) AS total",
            "array_except(sequence(array_min(used.month), array_max(used.month)), points.month) AS gaps",
        )
    )


def _initialize_fits(timelines: DataFrame, block_size: int) -> DataFrame:
    """Build one row per fit: months (`calendar`), monthly totals (`targets`), initial `factors`, number of `blocks`."""
    return (
        timelines.selectExpr(
            *_FIT_KEY,
            "total / size(used) AS unit_mean",
            "posexplode(used) AS (position, point)",
        )
        .groupBy(*_FIT_KEY, "point.month")
        .agg(
            F.sum("point.month_value").alias("target"),
            expr("try_divide(sum(point.month_value), sum(unit_mean)) AS factor"),
            expr("count_if(position = 0) AS new_series"),
        )
        .groupBy(*_FIT_KEY)
        .agg(
            sort_array(collect_list(struct("month", "target", "factor"))).alias(
                "months"
            ),
            ceil(F.sum("new_series") / block_size).alias("blocks"),
        )
        .selectExpr(
            *_FIT_KEY,
            "blocks",
            "months.month AS calendar",
            "months.target AS targets",
            "months.factor AS factors",
        )
    )


def _fit_month_factors(timelines: DataFrame, block_size: int) -> DataFrame:
    fits = stage(_initialize_fits(timelines, block_size))
    patterns = timelines.groupBy(*_FIT_KEY, col("used.month").alias("months")).agg(
        F.sum("total").alias("total")
    )
    blocks = (
        skew_aware_join(patterns, fits.select(*_FIT_KEY, "blocks"), _FIT_KEY, "inner")
        .groupBy(*_FIT_KEY, expr("pmod(xxhash64(months), blocks)"))
        .agg(
            collect_list(struct("months", size("months").alias("size"), "total")).alias(
                "patterns"
            )
        )
        .selectExpr(
            *_FIT_KEY, "flatten(patterns.months)", "patterns.size", "patterns.total"
        )
        .toDF(*_FIT_KEY, *_BLOCK_COLUMNS)
    )
    single_block_fits = skew_aware_join(
        blocks, fits.where("blocks = 1"), _FIT_KEY, "inner"
    )
    solved_fits = stage(
        single_block_fits.withColumn(
            "factors",
            _apply_numpy_udf(
                _solve_single_block, "targets", "factors", "calendar", *_BLOCK_COLUMNS
            ),
        ).select(*fits.columns)
    )
    multi_block_fits = fits.where("blocks > 1")
    if multi_block_fits.isEmpty():
        return solved_fits
    return solved_fits.unionByName(
        _solve_across_blocks(
            multi_block_fits,
            stage(
                skew_aware_join(
                    blocks, multi_block_fits.select(*_FIT_KEY), _FIT_KEY, "inner"
                )
            ),
        )
    )


def _solve_across_blocks(fits: DataFrame, blocks: DataFrame) -> DataFrame:
    columns = fits.columns
    convergence = _ConvergenceTracker()
    while True:
        overlap = (
            skew_aware_join(blocks, fits, _FIT_KEY, "inner")
            .select(
                *_FIT_KEY,
                posexplode(
                    _apply_numpy_udf(
                        _compute_overlap_matrix, "factors", "calendar", *_BLOCK_COLUMNS
                    )
                ),
            )
            .groupBy(*_FIT_KEY, "pos")
            .agg(F.sum("col").alias("cell"))
            .groupBy(*_FIT_KEY)
            .agg(expr("sort_array(collect_list(struct(pos, cell))).cell AS overlap"))
        )
        fits = stage(
            fits.join(overlap, _FIT_KEY)
            .withColumn(
                "misfit",
                array_max(
                    _apply_numpy_udf(_compute_relative_error, "targets", "overlap")
                ),
            )
            .withColumn(
                "factors",
                _apply_numpy_udf(_newton_step, "targets", "factors", "overlap"),
            )
            .select(*columns, "misfit")
        )
        if convergence.is_reached(fits.agg(F.max("misfit")).first()[0]):
            return fits.select(*columns)


def _apply_numpy_udf(function: Callable[..., np.ndarray], *columns: str) -> Column:
    """Apply a NumPy function row by row in a pandas UDF. Each row is a whole block or fit, so there are few."""

    def apply(*args: pd.Series) -> pd.Series:
        return pd.Series([function(*row) for row in zip(*args)], dtype=object)

    return pandas_udf(apply, "ARRAY<DOUBLE>")(*columns)


def _compute_overlap_matrix(factors, calendar, months, sizes, totals) -> np.ndarray:
    """Compute the flattened month-by-month matrix of `total * share * share`, summed over a block's patterns.

    A share is the fraction of a pattern's total that the factors assign to a month. The matrix's row sums are
    the fitted monthly totals, and `diag(row sums) - matrix` is the Hessian with respect to the log factors.
    """
    shares = np.zeros((len(sizes), len(calendar)))
    month_indices = np.searchsorted(calendar, months)
    shares[np.repeat(np.arange(len(sizes)), sizes), month_indices] = factors[
        month_indices
    ]
    shares /= shares.sum(axis=1, keepdims=True)
    return ((shares.T * totals) @ shares).ravel()


def _compute_relative_error(targets, overlap) -> np.ndarray:
    """Return each fitted monthly total's relative error against the reported total, or infinity if undefined."""
    errors = np.abs(overlap.reshape(len(targets), -1).sum(axis=1) / targets - 1)
    return np.where(np.isnan(errors), np.inf, errors)


def _newton_step(targets, factors, overlap) -> np.ndarray:
    """Apply one Newton step to the factors. Logarithmic damping guarantees descent and vanishes near the solution."""
    if not np.isfinite(overlap).all():
        return factors
    matrix = overlap.reshape(len(targets), -1)
    fitted = matrix.sum(axis=1)
    scale = np.sqrt(fitted)
    # A small ridge term fixes the overall scale of the factors, which the totals leave unconstrained. It would
    # also amplify rounding noise in months with large totals, so residuals at that level are zeroed.
    hessian = (1 + 1e-12) * np.eye(len(scale)) - matrix / np.outer(scale, scale)
    residuals = np.where(
        np.abs(targets - fitted) > _EPSILON * targets, targets - fitted, 0
    )
    step = np.linalg.solve(hessian, residuals / scale) / scale
    step_range = np.ptp(step)
    return (
        factors * np.exp((step - step.mean()) * np.log1p(step_range) / step_range)
        if step_range
        else factors
    )


def _solve_single_block(targets, factors, calendar, *block) -> np.ndarray:
    convergence = _ConvergenceTracker()
    while True:
        overlap = _compute_overlap_matrix(factors, calendar, *block)
        factors = _newton_step(targets, factors, overlap)
        if convergence.is_reached(_compute_relative_error(targets, overlap).max()):
            return factors
