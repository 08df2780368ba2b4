"""Sample a corpus to match target token shares across multiple dimensions.

Iterative proportional fitting (Deming and Stephan, 1940) finds one factor per dimension value, such as a source,
language or topic. A document's sampling rate is the product of its factors, capped at the maximum repeat count.
Only built-in Spark functions are used. The fit runs on token totals per cell (a combination of targeted values).
These totals stay in DataFrames, so dimensions can have arbitrarily high cardinality.
"""

import math
import warnings
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    floor,
    get,
    least,
    lit,
    posexplode,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyward.llm.columns import get_unused_column_name
from tallyward.operators.skew import skew_aware_join
from tallyward.runtime.scratch import stage

Weights = Mapping[str | None, float] | DataFrame

_SWEEPS_PER_JOB = 6
_CELLS_PER_TASK = 100_000
# The fit has stalled if more than this fraction of the error remains after a job's sweeps.
_STALL_RATIO = 0.98
_EPSILON = 1e-12


class InfeasibleTargetsError(UserWarning):
    """No sampling rates satisfy all targets within the token budget and repeat limit."""


@dataclass(frozen=True)
class Mixture:
    """Fitted `rates` per `cell`. `gap` is the largest total shortfall or surplus in token share of any dimension."""

    targets: Mapping[str, Weights]
    rates: DataFrame
    gap: float


def compute_temperature_weights(
    docs: DataFrame,
    dimension: str,
    exponent: float,
    max_boost: float = math.inf,
    tokens_column: str = "n_tokens",
) -> DataFrame:
    """Compute a `weight` per `value`, proportional to its token count raised to `exponent`.

    An exponent of 1 preserves the original shares, and 0 makes them uniform. Every value with tokens gets a row,
    including null. Since rare values have few tokens to sample, each share is capped at `max_boost` times the
    original share, and the excess is redistributed among the other values.
    """
    grouped = docs.filter(col(tokens_column) > 0).groupBy(
        col(dimension).cast("string").alias("value")
    )
    token_counts = stage(
        grouped.agg(F.sum(tokens_column).cast("double").alias("tokens"))
    )
    raw_weight = F.pow("tokens", float(exponent))
    total_tokens, total_weight = token_counts.agg(
        F.sum("tokens"), F.sum(raw_weight)
    ).first()
    weight_cap = col("tokens") * (
        max_boost * total_weight / total_tokens if total_tokens else 0.0
    )

    # Each iteration scales up the uncapped weights, which may push more of them to their cap.
    prev_scale, scale = 0.0, 1.0
    while scale > prev_scale * (1 + _EPSILON):
        is_capped = raw_weight * scale > weight_cap
        capped_sum, uncapped_sum = token_counts.agg(
            F.sum(when(is_capped, weight_cap)), F.sum(when(~is_capped, raw_weight))
        ).first()
        prev_scale = scale
        scale = (
            (total_weight - capped_sum) / uncapped_sum
            if capped_sum and uncapped_sum
            else scale
        )
    return token_counts.select(
        "value", least(raw_weight * scale, weight_cap).alias("weight")
    )


def fit_sampling_rates(
    docs: DataFrame,
    targets: Mapping[str, Weights],
    budget: float = 0.5,
    max_repeats: float = 1.0,
    tolerance: float = 1e-4,
    tokens_column: str = "n_tokens",
) -> Mixture:
    """Fit sampling rates that yield `budget` times the tokens in `docs`, distributed according to `targets`.

    `targets` maps each column to the weights of its values. In a mapping, the `None` key covers null and all
    unlisted values. A DataFrame has one row per `value` with its `weight`, and null matches only null.
    Values without a weight are never sampled. Weights are normalized over the values that have tokens
    available. Fitting continues until the total shortfall and total surplus in each dimension's shares are both
    within `tolerance`. If it stalls first, the last fit is returned with an `InfeasibleTargetsError` warning.
    Duplicate rows are all counted, rows with null or zero tokens are ignored, and empty input yields no rates.
    """
    if not targets or budget <= 0 or max_repeats <= 0:
        raise ValueError(
            "Give at least one target, a positive budget and a positive max_repeats."
        )
    grouped = docs.filter(col(tokens_column) > 0).groupBy(
        _build_cell_key(targets).alias("cell")
    )
    cells = stage(grouped.agg(F.sum(tokens_column).cast("double").alias("tokens")))
    num_cells, total_tokens = cells.agg(count("*"), F.sum("tokens")).first()
    num_partitions = math.ceil((num_cells + 1) / _CELLS_PER_TASK)
    token_budget = budget * (total_tokens or 1.0)
    cells = (
        _with_target_tokens(cells, targets, token_budget)
        .coalesce(num_partitions)
        .withColumn("factor", lit(float(budget)))
    )

    rate = least("factor", lit(float(max_repeats)))
    sampled_tokens = F.sum(col("tokens") * rate)
    gap = math.inf
    while True:
        for axis in [*range(len(targets))] * _SWEEPS_PER_JOB:
            cells = _rescale_factors(
                cells, axis, sampled_tokens, fits_one_task=num_partitions == 1
            )
        cells = stage(cells).coalesce(num_partitions)
        prev_gap = gap
        gap = _compute_max_marginal_error(cells, sampled_tokens) / token_budget
        if gap <= tolerance or not gap < _STALL_RATIO * prev_gap:
            break
    if gap > tolerance:
        warnings.warn(
            f"A token share stays {gap:.2g} away from its target.",
            InfeasibleTargetsError,
            stacklevel=2,
        )
    return Mixture(targets, cells.select("cell", rate.alias("rate")), gap)


def sample_mixture(
    docs: DataFrame,
    mixture: Mixture,
    seed: int = 0,
    id_column: str = "doc_id",
    tokens_column: str = "n_tokens",
) -> DataFrame:
    """Add each row's fitted sampling `rate` and a sampled number of `copies` whose expected value is that rate.

    Sampling hashes the id and seed, so it is deterministic across runs, and rows with the same id (including
    null) share a random value. Rows with null or zero tokens get a rate of 0. All rows are returned, and any
    existing `rate` or `copies` column is overwritten.
    """
    temp_rate_column = get_unused_column_name(docs, "result")
    keyed_docs = docs.select(
        struct("*").alias("row"), _build_cell_key(mixture.targets).alias("cell")
    )
    rate = coalesce(when(col("row")[tokens_column] > 0, col("rate")), lit(0.0))
    docs_with_rate = skew_aware_join(keyed_docs, mixture.rates, ["cell"]).select(
        "row.*", rate.alias(temp_rate_column)
    )
    uniform_draw = shiftrightunsigned(xxhash64(id_column, lit(seed)), 16) / 2.0**48
    return docs_with_rate.withColumns(
        {
            "rate": col(temp_rate_column),
            "copies": floor(col(temp_rate_column) + uniform_draw),
        }
    ).drop(temp_rate_column)


def _build_cell_key(targets: Mapping[str, Weights]) -> Column:
    """Build an array of a row's value in each dimension, using null for values not listed in a weight mapping."""

    def mask_unlisted_value(value: Column, weights: Weights) -> Column:
        if isinstance(weights, DataFrame):
            return value
        return when(value.isin([name for name in weights if name is not None]), value)

    return array(
        *(
            mask_unlisted_value(col(dimension).cast("string"), weights)
            for dimension, weights in targets.items()
        )
    )


def _with_dimension_value(cells: DataFrame, axis: int) -> DataFrame:
    """Add one dimension's `value`, wrapped in an array to make it a null-safe join key."""
    return cells.withColumn("value", array(col("cell")[axis]))


def _build_weight_table(spark: SparkSession, weights: Weights) -> DataFrame:
    """Return the positive weights, keyed by array-wrapped value."""
    if not isinstance(weights, DataFrame):
        value_array = pa.array(list(weights), pa.string())
        weight_array = pa.array(map(float, weights.values()), pa.float64())
        weights = spark.createDataFrame(
            pa.table({"value": value_array, "weight": weight_array})
        )
    return weights.filter("weight > 0").selectExpr(
        "array(string(value)) AS value", "double(weight) AS weight"
    )


def _with_target_tokens(
    cells: DataFrame, targets: Mapping[str, Weights], token_budget: float
) -> DataFrame:
    """Filter to cells eligible for sampling and add the target token count for their value in each dimension."""
    cells = cells.withColumn("weights", array().cast("array<double>"))
    for axis, weights in enumerate(targets.values()):
        weighted_cells = skew_aware_join(
            _with_dimension_value(cells, axis),
            _build_weight_table(cells.sparkSession, weights),
            ["value"],
            "inner",
        )
        cells = weighted_cells.select(
            "cell", "tokens", array_append("weights", col("weight")).alias("weights")
        )
    cells = stage(cells)
    value_weights = (
        cells.select("cell", posexplode("weights"))
        .selectExpr("pos", "cell[pos]", "col")
        .distinct()
    )
    weight_totals = dict(value_weights.groupBy("pos").sum("col").collect())
    target_tokens = [
        col("weights")[axis] * token_budget / weight_totals.get(axis, 1)
        for axis in range(len(targets))
    ]
    return cells.select("cell", "tokens", array(*target_tokens).alias("goals"))


def _rescale_factors(
    cells: DataFrame, axis: int, sampled_tokens: Column, fits_one_task: bool
) -> DataFrame:
    """Rescale the factors so that one dimension's marginal token counts match their targets."""
    if fits_one_task:
        cells_with_marginals = cells.withColumn(
            "got", sampled_tokens.over(Window.partitionBy(col("cell")[axis]))
        )
    else:
        # Aggregate and join to avoid skew: a window would put all cells of a common language or topic in one task.
        keyed_cells = stage(_with_dimension_value(cells, axis))
        cells_with_marginals = skew_aware_join(
            keyed_cells,
            stage(keyed_cells.groupBy("value").agg(sampled_tokens.alias("got"))),
            ["value"],
        )
    correction = coalesce(try_divide(col("goals")[axis], col("got")), lit(1))
    return cells_with_marginals.withColumn("factor", col("factor") * correction).select(
        cells.columns
    )


def _compute_max_marginal_error(cells: DataFrame, sampled_tokens: Column) -> float:
    """Return the largest total token shortfall or surplus of any dimension.

    Errors are summed because a long tail of rare values would always pass a per-value check.
    """
    grouped = cells.select("*", posexplode("cell").alias("axis", "value")).groupBy(
        "axis", "value"
    )
    residuals = grouped.agg(
        (sampled_tokens - F.max(get("goals", "axis"))).alias("surplus")
    )
    errors_by_sign = residuals.groupBy("axis", col("surplus") > 0).agg(
        F.abs(F.sum("surplus")).alias("tokens")
    )
    return errors_by_sign.agg(F.max("tokens")).first()[0] or 0.0
