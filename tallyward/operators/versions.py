"""Deduplicate observations, track their corrections and measure the impact on reported totals.

The most recently updated entry is current. Ties go to the greatest raw value, and nulls rank lowest,
so the result does not depend on arrival order.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_diff,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyward.model import OBSERVATION_KEY, REPORT_KEY, SERIES_KEY
from tallyward.operators import hierarchy, quality, resolve
from tallyward.operators.ingest import filter_valid_entries
from tallyward.operators.sequences import with_predecessors
from tallyward.operators.skew import (
    broadcast_if_small,
    find_skewed_keys,
    repartition_by_size,
    aggregate_by_key,
)


def version(*extra_columns: str) -> Column:
    """Return an ordering struct whose maximum within an observation identifies the current entry."""
    return struct("updated_at", "raw_value", *extra_columns)


def group_by_observation(rows: DataFrame, within: Sequence[str] = ()) -> GroupedData:
    """Group by observation. The leading hash avoids most string comparisons in the aggregation's sort."""
    return rows.groupBy(
        xxhash64(*OBSERVATION_KEY).alias("observation_hash"), *OBSERVATION_KEY, *within
    )


def _aggregate_by_partial_key(
    rows: DataFrame,
    keys: list[str],
    aggregate_fn: Callable[[DataFrame], DataFrame],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Like `aggregate_by_key`, for a subset of the observation key. Falls back to the full key if `keys` is skewed."""
    if find_skewed_keys(rows if keys_like is None else keys_like, keys):
        return aggregate_by_key(rows, OBSERVATION_KEY, aggregate_fn, keys_like)
    return aggregate_fn(repartition_by_size(rows, keys))


def aggregate_by_observation(
    rows: DataFrame, *aggregates: Column, keys_like: DataFrame | None = None
) -> DataFrame:
    """Aggregate by observation with a single sort. Partitioning by report key improves shuffle compression."""
    return _aggregate_by_partial_key(
        rows,
        REPORT_KEY,
        lambda reports: group_by_observation(reports).agg(*aggregates),
        keys_like,
    )


def _valid_entries_with_updated_at(entries: DataFrame) -> DataFrame:
    return quality.with_updated_at(filter_valid_entries(entries))


def aggregate_by_series(
    entries: DataFrame, aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add `updated_at` to the valid entries and apply `aggregate_fn`, which must not aggregate across series."""
    return _aggregate_by_partial_key(
        filter_valid_entries(entries),
        SERIES_KEY,
        lambda rows: aggregate_fn(quality.with_updated_at(rows)),
    )


def keep_latest(rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the current `raw_value` and `updated_at` and the row count for each observation in `rows`."""
    return (
        group_by_observation(rows, within)
        .agg(F.max(version()).alias("current"), count("*").alias("row_count"))
        .selectExpr(
            *OBSERVATION_KEY,
            "current.raw_value",
            "current.updated_at",
            "row_count",
            *within,
        )
    )


def dedupe_latest(entries: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate the valid entries to one row per observation using `keep_latest`.

    `within` names columns the entries are already partitioned by; no observation may span partitions.
    If given, these columns are kept and no shuffle is needed.
    """
    valid_entries = _valid_entries_with_updated_at(entries)
    return (
        keep_latest(valid_entries, within)
        if within
        else _aggregate_by_partial_key(valid_entries, REPORT_KEY, keep_latest)
    )


def get_current_entries(entries: DataFrame) -> DataFrame:
    """Return the current entry for each observation, with the same columns as `entries`."""
    extra_columns = [
        name for name in entries.columns if name not in (*OBSERVATION_KEY, "raw_value")
    ]
    latest = group_by_observation(_valid_entries_with_updated_at(entries)).agg(
        F.max(version(*extra_columns)).alias("current")
    )
    return latest.select(*OBSERVATION_KEY, "current.*").select(*entries.columns)


def filter_usable_values(current_entries: DataFrame, elements: DataFrame) -> DataFrame:
    """Add `typed_value` and keep rows of the given elements that have a monthly period and a non-null typed value."""
    typed_entries = quality.with_typed_value(
        resolve.of_elements(quality.filter_monthly_periods(current_entries), elements)
    )
    return typed_entries.filter("typed_value IS NOT NULL")


def get_current_usable_values(entries: DataFrame, elements: DataFrame) -> DataFrame:
    """Return the current, usable values of the given elements. Values cleared by a correction are dropped."""
    return filter_usable_values(dedupe_latest(entries), elements)


def detect_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming rows that insert an observation (`is_new`) or supersede its stored row (`replaced_value`)."""
    columns = [*OBSERVATION_KEY, "updated_at", "raw_value"]
    combined = stored.selectExpr(*columns, "true AS is_stored").union(
        incoming.selectExpr(*columns, "false")
    )
    aggregates = F.max(version()).alias("best"), F.max(
        when(col("is_stored"), version())
    ).alias("held")
    return (
        aggregate_by_observation(combined, *aggregates, keys_like=incoming)
        .filter("best IS DISTINCT FROM held")
        .selectExpr(
            *OBSERVATION_KEY,
            "best.raw_value",
            "best.updated_at",
            "held IS NULL AS is_new",
            "held.raw_value AS replaced_value",
        )
    )


def build_correction_history(entries: DataFrame) -> DataFrame:
    """Return all versions of observations with more than one, numbered oldest first. Duplicates count as one version."""
    valid_entries = filter_valid_entries(entries)
    skewed_keys = find_skewed_keys(valid_entries, OBSERVATION_KEY)
    versions = (
        quality.with_updated_at(
            valid_entries
            if skewed_keys
            else valid_entries.repartition(*OBSERVATION_KEY)
        )
        .groupBy(*OBSERVATION_KEY, "updated_at", "raw_value")
        .agg(
            F.min("received_on").alias("first_received"), count("*").alias("row_count")
        )
    )
    return (
        with_predecessors(
            versions, OBSERVATION_KEY, ["updated_at"], "raw_value", heavy=skewed_keys
        )
        .filter("sequence_length > 1")
        .selectExpr(
            *OBSERVATION_KEY,
            "int(position) AS version_no",
            "updated_at",
            "raw_value",
            "previous_1 AS previous_value",
            "first_received",
            "row_count",
            "position = sequence_length AS is_current",
        )
    )


def _sum_by_country_month(
    observations: DataFrame, units: DataFrame, measures: dict[str, str]
) -> DataFrame:
    """Sum expressions per country and month. Pre-aggregating by unit avoids skew in the join."""
    unit_totals = observations.groupBy("unit_uid", "period_code").agg(
        *(
            F.expr(f"coalesce(sum({expr}), 0) AS {name}")
            for name, expr in measures.items()
        )
    )
    totals_with_country = quality.with_period(unit_totals).join(
        broadcast_if_small(hierarchy.get_unit_countries(units)), "unit_uid", "left"
    )
    return totals_with_country.groupBy("country_name", "period_start").agg(
        *(F.expr(f"sum({name}) AS {name}") for name in measures)
    )


def compute_duplicate_impact(
    entries: DataFrame, elements: DataFrame, units: DataFrame
) -> DataFrame:
    """Count duplicate and superseded rows per country and month, and measure how much they inflate the volume."""

    def aggregate_observations(rows: DataFrame) -> DataFrame:
        versions = rows.groupBy(*OBSERVATION_KEY, "updated_at", "raw_value").agg(
            count("*").alias("copies")
        )
        return group_by_observation(
            quality.with_typed_value(resolve.with_element(versions, elements))
        ).agg(
            F.sum("copies").alias("rows"),
            count("*").alias("versions"),
            F.expr("sum(copies * typed_value) AS volume"),
            F.max(version("typed_value")).alias("current"),
        )

    measures = {
        "row_count": "rows",
        "current_count": "1",
        "copy_count": "rows - versions",
        "superseded_count": "versions - 1",
        "raw_volume": "volume",
        "clean_volume": "current.typed_value",
    }
    totals = _sum_by_country_month(
        aggregate_by_series(entries, aggregate_observations), units, measures
    )
    return totals.withColumn(
        "inflation_ratio", try_divide("raw_volume", "clean_volume")
    )


def compute_volumes_as_reported(
    entries: DataFrame,
    elements: DataFrame,
    units: DataFrame,
    horizons: Sequence[int] = (30, 60, 90, 180),
) -> DataFrame:
    """Compute each country's monthly total as of `horizons` days after month end, alongside the final total."""
    as_of_filters = {
        "final": "true",
        **{f"day_{days}": f"waited <= {days}" for days in horizons},
    }

    def aggregate_observations(rows: DataFrame) -> DataFrame:
        typed_entries = (
            resolve.of_elements(
                quality.filter_monthly_periods(rows),
                resolve.filter_additive_elements(elements),
            )
            .transform(quality.with_typed_value)
            .withColumns(
                {
                    "entry": version("typed_value"),
                    "waited": date_diff("received_on", "period_end"),
                }
            )
        )
        return group_by_observation(typed_entries).agg(
            *(
                F.expr(f"max(entry) FILTER (WHERE {condition}) AS {name}")
                for name, condition in as_of_filters.items()
            )
        )

    measures = {f"{name}_count": f"int({name} IS NOT NULL)" for name in as_of_filters}
    measures |= {f"{name}_volume": f"{name}.typed_value" for name in as_of_filters}
    stack_args = ", ".join(
        f"{days}, day_{days}_count, day_{days}_volume" for days in horizons
    )
    return _sum_by_country_month(
        aggregate_by_series(entries, aggregate_observations), units, measures
    ).selectExpr(
        "country_name",
        "period_start",
        f"stack({len(horizons)}, {stack_args}) AS (days_after, known_count, known_volume)",
        "final_count",
        "final_volume",
    )
