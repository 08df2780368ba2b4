"""Profile raw entries for data quality defects, value loss and submitter activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit

from tallyward.functions import text, values
from tallyward.operators import hierarchy, quality, resolve
from tallyward.operators.ingest import filter_valid_entries
from tallyward.operators.skew import broadcast_if_small

_DEFECT_CONDITIONS = {
    "row_count": "true",
    "late_rows": "is_late_reported",
    "zero_rows": "is_explicit_zero",
    "missing_rows": "is_missing_value",
    "unusable_rows": "NOT is_missing_value AND typed_value IS NULL",
    "unknown_element_rows": "is_unknown_element",
    "unknown_combo_rows": "is_unknown_combo",
}


def build_quality_scorecard(
    entries: DataFrame, elements: DataFrame, combos: DataFrame, units: DataFrame
) -> DataFrame:
    """Count the entries with each defect per quarter at district, region, country and overall level."""
    counts_by_unit = (
        resolve.flag_unknown_uids(
            filter_valid_entries(entries), element=elements, combo=combos
        )
        .transform(resolve.with_element, elements)
        .transform(quality.with_typed_value)
        .transform(quality.with_flags)
        .transform(quality.with_quarter)
        .groupBy("unit_uid", "quarter_label")
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in _DEFECT_CONDITIONS.items()
            )
        )
    )
    registry = hierarchy.get_unit_ancestors(units).withColumn(
        "is_registered", lit(True)
    )
    scopes = "stack(4, 'district', district_uid, 'region', region_uid, 'country', country_uid, 'all', NULL)"
    return (
        counts_by_unit.join(broadcast_if_small(registry), "unit_uid", "left")
        .selectExpr("*", "IF(is_registered, 0, row_count) AS unknown_unit_rows")
        .selectExpr("*", f"{scopes} AS (scope_level, scope_uid)")
        .groupBy("scope_level", "scope_uid", "quarter_label")
        .agg(
            *(
                expr(f"sum({name}) AS {name}")
                for name in [*_DEFECT_CONDITIONS, "unknown_unit_rows"]
            )
        )
    )


def summarize_value_loss(entries: DataFrame, elements: DataFrame) -> DataFrame:
    """Summarize why each element's values are unusable or suspect, with the most frequent value per reason.

    Each distinct raw value is validated once per element, however often it occurs.
    """
    supported_types = ", ".join(f"'{name}'" for name in values.VALUE_RULES)
    reason = f"""CASE
        WHEN is_unknown_element THEN 'unknown_element'
        WHEN is_missing_value THEN 'missing'
        WHEN (value_type IN ({supported_types})) IS NOT TRUE THEN 'unsupported_type'
        WHEN typed_value IS NULL AND value_type = 'INTEGER_ZERO_OR_POSITIVE'
            AND raw_value RLIKE r'{values.DIGITS_PATTERN}' THEN 'overflow'
        WHEN typed_value IS NULL THEN 'bad_format'
        WHEN value_type = 'PERCENTAGE' AND typed_value NOT BETWEEN 0 AND 100 THEN 'out_of_range'
        ELSE 'ok' END"""
    return (
        resolve.flag_unknown_uids(
            filter_valid_entries(entries).groupBy("element_uid", "raw_value").count(),
            element=elements,
        )
        .transform(resolve.with_element, elements)
        .transform(quality.with_typed_value)
        .withColumn("is_missing_value", values.is_missing("raw_value"))
        .groupBy("element_uid", expr(reason).alias("reason"))
        .agg(
            F.sum("count").alias("row_count"),
            count("raw_value").alias("distinct_values"),
            expr(
                "min_by(raw_value, struct(raw_value IS NULL, -count, raw_value)) AS commonest_value"
            ),
        )
    )


def summarize_submitter_activity(entries: DataFrame) -> DataFrame:
    """Summarize entry volume, unit coverage and lateness per data entry account, ignoring case in account names.

    The exact median keeps one counter per distinct delay in days, so high-volume accounts cost no more than others.
    """
    dimensions = ["stored_by", "unit_uid", "days_since_period_end"]
    stats_by_dimension = (
        quality.with_flags(filter_valid_entries(entries))
        .groupBy(*dimensions)
        .agg(
            count("*").alias("rows"),
            count_if("is_late_reported").alias("late"),
            F.max("updated_at").alias("edit"),
        )
        .withColumn("account", text.normalize_account_name("stored_by"))
        .groupingSets(
            [["account", dimension] for dimension in dimensions], "account", *dimensions
        )
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("late").alias("late"),
            F.max("edit").alias("edit"),
        )
    )
    return stats_by_dimension.groupBy("account").agg(
        count("stored_by").alias("spelling_count"),
        expr("sum(rows) FILTER (WHERE unit_uid IS NOT NULL) AS row_count"),
        count("unit_uid").alias("unit_count"),
        expr("sum(late) FILTER (WHERE unit_uid IS NOT NULL) AS late_rows"),
        expr("percentile(days_since_period_end, 0.5, rows) AS median_lag_days"),
        F.max("edit").alias("last_active"),
    )
