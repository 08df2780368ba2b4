"""Cluster facilities by reporting behaviour, so that support can be targeted to each segment."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    expr,
    greatest,
    lit,
    size,
    stddev_pop,
    struct,
)

from tallyward.operators import hierarchy, quality
from tallyward.operators.ingest import filter_valid_entries
from tallyward.operators.reporting import reported_months
from tallyward.operators.skew import broadcast_if_small
from tallyward.runtime.scratch import stage
from tallyward.runtime.threads import run_concurrently

_FLAG_BY_SHARE_COLUMN = {
    "late_share": "is_late_reported",
    "zero_share": "is_explicit_zero",
    "missing_share": "is_missing_value",
}
SHARE_COLUMNS = [*_FLAG_BY_SHARE_COLUMN, "month_share"]
# Effectively unlimited: k-means always converges, but Spark requires an iteration limit.
_MAX_ITERATIONS = 2**31 - 1


def compute_reporting_features(entries: DataFrame, units: DataFrame) -> DataFrame:
    """Compute each reporting facility's shares of late, zero and missing entries, and its share of months reported."""
    facilities = hierarchy.facilities(units).select("unit_uid").distinct()
    return (
        quality.with_flags(filter_valid_entries(entries))
        .groupBy("unit_uid")
        .agg(
            *(
                expr(f"avg(int({flag})) AS {share}")
                for share, flag in _FLAG_BY_SHARE_COLUMN.items()
            ),
            count_distinct("period_start").alias("months"),
        )
        .join(broadcast_if_small(facilities), "unit_uid")
        .withColumn(
            "month_share",
            col("months") / greatest(size(reported_months(entries)), lit(1)),
        )
        .drop("months")
    )


def cluster_facilities(
    entries: DataFrame,
    units: DataFrame,
    num_clusters: int = 5,
    num_runs: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Return the reporting features with a `segment` from the lowest-cost k-means run on the standardized shares."""
    features = stage(compute_reporting_features(entries, units))
    moments = features.agg(
        *(struct(avg(share), stddev_pop(share)) for share in SHARE_COLUMNS)
    ).first()
    scaled_cols = [
        (col(share) - mean) / stddev
        for share, (mean, stddev) in zip(SHARE_COLUMNS, moments)
        if stddev
    ]
    if not scaled_cols:
        return features.withColumn("segment", lit(0))
    vectors = features.withColumn("features", array_to_vector(array(*scaled_cols)))
    k_means = partial(
        KMeans,
        k=num_clusters,
        maxIter=_MAX_ITERATIONS,
        tol=0.01,
        predictionCol="segment",
    )
    models = run_concurrently(
        features.sparkSession,
        [partial(k_means(seed=seed + n).fit, vectors) for n in range(num_runs)],
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(vectors)
        .drop("features")
    )
