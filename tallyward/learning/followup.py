"""Score new entries for review based on historical follow-up flags.

Entries are bucketed by value kind and by distance from their series baseline. A bucket's score is its
historical flag rate, smoothed towards the rate for its value kind when the bucket has few entries.
Training takes a single aggregation, and the bucket table explains every score.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    log1p,
    xxhash64,
)

from tallyward.functions.values import VALUE_RULES, read_decimal
from tallyward.operators import quality, resolve
from tallyward.operators.ingest import filter_valid_entries
from tallyward.operators.skew import skew_aware_join
from tallyward.runtime.scratch import stage

_BUCKET_KEY = ["value_kind", "distance"]
# Smoothing prior: the pseudo-count, and the flag rate assumed when there is no history.
_PRIOR_ENTRIES, _PRIOR_RATE = 20, 0.01


def _extract_entry_features(entries: DataFrame, elements: DataFrame) -> DataFrame:
    """Return the valid entries with `series`, `value_kind` and log-scaled `size` features."""
    numeric_types = ", ".join(f"'{name}'" for name in VALUE_RULES)
    value_kind_sql = f"""CASE
        WHEN is_missing_value THEN 'missing'
        WHEN typed_value IS NULL AND value_type IN ({numeric_types}) THEN 'unreadable'
        WHEN figure IS NULL THEN 'text'
        WHEN figure = 0 THEN IF(value_type = 'PERCENTAGE', 'zero_rate', 'zero')
        ELSE 'number' END"""
    return (
        resolve.with_element(filter_valid_entries(entries), elements)
        .transform(quality.with_typed_value)
        .transform(quality.with_flags)
        .withColumn(
            "series", xxhash64("unit_uid", "element_uid", "combo_uid", "attribute_uid")
        )
        .withColumn("figure", read_decimal("raw_value"))
        .withColumns(
            {"size": log1p(F.abs("figure")), "value_kind": expr(value_kind_sql)}
        )
    )


def _with_distance(features: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add `distance`, the log ratio to the series baseline, binned in steps of 0.5."""
    distance = expr("coalesce(try_cast(rint(2 * (size - usual_size)) AS INT), 0)")
    return skew_aware_join(features, baselines, ["series"]).withColumn(
        "distance", distance
    )


def _compute_bucket_rates(labelled: DataFrame) -> DataFrame:
    kind_window = Window.partitionBy("value_kind")
    flagged_count = col("marked")
    total_count = col("seen")
    kind_rate = (
        F.sum(flagged_count).over(kind_window) + _PRIOR_RATE * _PRIOR_ENTRIES
    ) / (F.sum(total_count).over(kind_window) + _PRIOR_ENTRIES)
    return (
        labelled.groupBy(*_BUCKET_KEY)
        .agg(count_if("followup").alias("marked"), count("followup").alias("seen"))
        .select(
            *_BUCKET_KEY,
            (
                (flagged_count + kind_rate * _PRIOR_ENTRIES)
                / (total_count + _PRIOR_ENTRIES)
            ).alias("rate"),
        )
    )


def score_entries(entries: DataFrame, elements: DataFrame, start: date) -> DataFrame:
    """Train on entries received before `start`, and return valid entries from `start` onward with `followup_score`."""
    features = _extract_entry_features(entries, elements)
    baselines = stage(
        features.groupBy("series").agg(
            expr("avg(IF(value_kind = 'number', size, NULL)) AS usual_size")
        )
    )
    is_new = col("received_on") >= start
    rates = stage(
        _compute_bucket_rates(_with_distance(features.filter(~is_new), baselines))
    )
    scored = skew_aware_join(
        _with_distance(features.filter(is_new), baselines), rates, _BUCKET_KEY
    )
    return scored.select(
        *entries.columns, coalesce("rate", lit(_PRIOR_RATE)).alias("followup_score")
    )
