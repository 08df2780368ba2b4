"""Parse values and dates and add quality flags to entries, using row-level transformations with no shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyward.functions import periods, stamps, values
from tallyward.model import GRACE_DAYS


def with_typed_value(
    rows: DataFrame, rules: values.ValueRules = values.VALUE_RULES
) -> DataFrame:
    """Add `typed_value` to rows that have `raw_value` and `value_type`."""
    return rows.withColumn(
        "typed_value", values.typed_value("raw_value", "value_type", rules)
    )


def with_period(rows: DataFrame) -> DataFrame:
    """Add `period_start` and `period_end`, null where the period code is not a valid month."""
    with_start = rows.withColumn("period_start", periods.period_start("period_code"))
    return with_start.selectExpr("*", "last_day(period_start) AS period_end")


def filter_monthly_periods(rows: DataFrame) -> DataFrame:
    """Apply `with_period` and keep only the rows whose period code is a valid month."""
    return with_period(rows).filter("period_start IS NOT NULL")


def with_quarter(rows: DataFrame) -> DataFrame:
    """Add `quarter_label` to rows that have `period_start`."""
    return rows.withColumn("quarter_label", periods.quarter_label("period_start"))


def with_updated_at(rows: DataFrame) -> DataFrame:
    """Add `updated_at`, the timestamp parsed from `last_updated`."""
    return rows.withColumn("updated_at", stamps.parse_timestamp("last_updated"))


def with_flags(rows: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Add the period bounds, the edit time, the reporting delay and the late, zero and missing flags.

    The delay may be negative or null. The flags are never null: a null delay is not flagged as late.
    """
    return (
        with_updated_at(with_period(rows))
        .withColumn("updated_on", stamps.to_utc_date("updated_at"))
        .selectExpr("*", "date_diff(updated_on, period_end) AS days_since_period_end")
        .withColumns(
            {
                "is_late_reported": expr(
                    f"(days_since_period_end > {grace_days}) IS TRUE"
                ),
                "is_explicit_zero": values.is_explicit_zero("raw_value"),
                "is_missing_value": values.is_missing("raw_value"),
            }
        )
    )
