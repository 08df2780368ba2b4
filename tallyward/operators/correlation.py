"""Pairwise Pearson correlation between indicators.

Each task pre-aggregates its reports into one row of moments per element pair, and Spark merges those partial
aggregates. Pairs within a report are never exploded into rows, so the shuffle size stays linear in the input.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, struct

from tallyward.operators.series import join_country_names
from tallyward.runtime.workers import register_pickle_by_value

register_pickle_by_value(__name__)

_PAIR_KEY = ["country_name", "element_a", "element_b"]
_MOMENTS_SCHEMA = """
    country_name STRING, element_a STRING, element_b STRING, points BIGINT,
    mean_a DOUBLE, squares_a DOUBLE, low_a DOUBLE, high_a DOUBLE,
    mean_b DOUBLE, squares_b DOUBLE, low_b DOUBLE, high_b DOUBLE, products DOUBLE"""
_BATCHES_PER_CHUNK = 8


def compute_indicator_correlation(
    series: DataFrame, units: DataFrame, min_points: int = 12
) -> DataFrame:
    """Compute the Pearson correlation per country and pair of additive elements, over unit-months that have both."""
    reports = (
        join_country_names(series.where("is_additive"), units)
        .groupBy("unit_uid", "month", "country_name")
        .agg(collect_list(struct("element_uid", "month_value")).alias("figures"))
    )
    partial_moments = reports.select("country_name", "figures").mapInArrow(
        _compute_partial_moments, _MOMENTS_SCHEMA
    )

    pair_window = Window.partitionBy(*_PAIR_KEY)
    mean_shifts = {
        f"shift_{side}": col(f"mean_{side}")
        - F.sum(expr(f"points * mean_{side}")).over(pair_window)
        / F.sum("points").over(pair_window)
        for side in "ab"
    }
    correlation_expr = """try_divide(
        sum(products + points * shift_a * shift_b),
        sqrt(sum(squares_a + points * shift_a * shift_a)) * sqrt(sum(squares_b + points * shift_b * shift_b)))"""
    return (
        partial_moments.withColumns(mean_shifts)
        .groupBy(*_PAIR_KEY)
        .agg(
            F.sum("points").alias("point_count"),
            expr(
                f"IF(min(low_a) < max(high_a) AND min(low_b) < max(high_b), {correlation_expr}, NULL) AS correlation"
            ),
        )
        .where(col("point_count") >= min_points)
    )


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        reports = pa.Table.from_batches(chunk)
        for country in reports["country_name"].unique():
            country_reports = reports.filter(
                pc.equal(reports["country_name"], country)
            )["figures"].combine_chunks()
            yield from _compute_pair_moments(country.as_py(), country_reports)


def _compute_pair_moments(
    country: str, reports: pa.ListArray
) -> Iterator[pa.RecordBatch]:
    """Yield moments per element pair, pairing each element with those that sort after it in the same report."""
    report_indices = reports.value_parent_indices().to_numpy()
    element_codes, uids = pd.factorize(
        reports.flatten().field("element_uid").to_pandas(), sort=True
    )
    sort_order = np.lexsort([element_codes, report_indices])
    element_codes = element_codes[sort_order]
    values = reports.flatten().field("month_value").to_numpy()[sort_order]
    pair_counts = (
        np.searchsorted(report_indices, report_indices, side="right")
        - np.arange(len(report_indices))
        - 1
    )
    indices_by_element = np.split(
        np.argsort(element_codes, kind="stable"),
        np.cumsum(np.bincount(element_codes))[:-1],
    )
    for uid_a, indices in zip(uids, indices_by_element):
        counts = pair_counts[indices]
        indices_a = np.repeat(indices, counts)
        indices_b = (
            indices_a
            + 1
            + np.arange(len(indices_a))
            - np.repeat(np.cumsum(counts) - counts, counts)
        )
        pair_ids, codes_b = pd.factorize(element_codes[indices_b])
        if len(codes_b):
            deviation_a, moments_a = _centre_by_group(values[indices_a], pair_ids, "a")
            deviation_b, moments_b = _centre_by_group(values[indices_b], pair_ids, "b")
            yield pa.record_batch(
                {
                    "country_name": [country] * len(codes_b),
                    "element_a": [uid_a] * len(codes_b),
                    "element_b": uids[codes_b].tolist(),
                    "points": np.bincount(pair_ids),
                    **moments_a,
                    **moments_b,
                    "products": np.bincount(pair_ids, deviation_a * deviation_b),
                }
            )


def _centre_by_group(
    values: np.ndarray, group_ids: np.ndarray, side: str
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return each value's deviation from its group mean, and the per-group moments."""
    mean = np.bincount(group_ids, values) / np.bincount(group_ids)
    deviation = values - mean[group_ids]
    group_min = np.full(len(mean), np.inf)
    group_max = np.full(len(mean), -np.inf)
    np.minimum.at(group_min, group_ids, values)
    np.maximum.at(group_max, group_ids, values)
    moments = {
        "mean": mean,
        "squares": np.bincount(group_ids, deviation**2),
        "low": group_min,
        "high": group_max,
    }
    return deviation, {f"{name}_{side}": column for name, column in moments.items()}
