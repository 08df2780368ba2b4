"""Jobs on cleaned monthly time series: trends, rollups and anomaly detection."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.model import SERIES_KEY
from tallyward.operators import (
    adjustment,
    anomalies,
    correlation,
    peers,
    rules,
    series,
    snapshots,
    volumes,
)
from tallyward.runtime.scratch import stage
from tallyward.sources.exports import UNIT_LAYOUT, flatten_records
from tallyward.sources.tables import Tables
from tallyward.stores.folder import OutputFolder


def build_monthly_series(tables: Tables) -> DataFrame:
    """Build the cleaned monthly series from the input tables."""
    return series.monthly_series(tables.entries, tables.elements, tables.units)


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly value per unit and element, excluding duplicates and superseded entries."""
    monthly = build_monthly_series(Tables(spark, data_dir))
    return monthly.select(
        *SERIES_KEY, "period_start", "value_count", "month_value", "is_additive"
    )


def district_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year changes in each district's monthly totals."""
    tables = Tables(spark, data_dir)
    return series.compute_district_monthly_change(
        build_monthly_series(tables), tables.units
    )


def rolling_calendar_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three-month rolling average and year-to-date total for each monthly value."""
    return series.compute_rolling_calendar_average(
        build_monthly_series(Tables(spark, data_dir))
    )


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each series by interpolating the missing months."""
    return series.interpolate_missing_months(
        build_monthly_series(Tables(spark, data_dir))
    )


def series_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each series to find growing and declining services."""
    return series.fit_linear_trends(build_monthly_series(Tables(spark, data_dir)))


def detect_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each monthly value against the preceding twelve months, and write the three-sigma anomalies."""
    scored = stage(
        anomalies.detect_anomalies(build_monthly_series(Tables(spark, data_dir)))
    )
    OutputFolder(spark, output_dir).write("anomalies", scored.filter("is_anomaly"))
    return scored


def robust_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely data entry errors by their deviation from the series median."""
    return anomalies.robust_outliers(build_monthly_series(Tables(spark, data_dir)))


def repeated_value_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facilities that report an identical value in consecutive months."""
    return anomalies.repeated_value_runs(build_monthly_series(Tables(spark, data_dir)))


def validation_rule_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the reports that violate a cross-indicator validation rule, and write out any invalid rules."""
    tables = Tables(spark, data_dir)
    checked_rules = rules.validate_rules(tables.rules, tables.elements)
    OutputFolder(spark, output_dir).write(
        "unusable_rules", checked_rules.filter("size(problems) > 0")
    )
    return rules.find_rule_violations(
        build_monthly_series(tables), checked_rules.filter("size(problems) = 0")
    )


def facility_peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each facility's yearly workload against facilities of the same type and country."""
    tables = Tables(spark, data_dir)
    return peers.compute_peer_benchmark(build_monthly_series(tables), tables.units)


def indicator_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise indicator correlations per country."""
    tables = Tables(spark, data_dir)
    return correlation.compute_indicator_correlation(
        build_monthly_series(tables), tables.units
    )


def nonreporting_adjusted_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust national monthly totals for non-reporting facilities."""
    tables = Tables(spark, data_dir)
    return adjustment.adjust_volumes_for_nonreporting(
        build_monthly_series(tables), tables.units
    )


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each element by quarter to every level of the org unit hierarchy."""
    tables = Tables(spark, data_dir)
    return volumes.hierarchy_rollup(build_monthly_series(tables), tables.units)


def historic_district_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute service volumes to the district each facility belonged to at the time."""
    tables = Tables(spark, data_dir)
    history = stage(
        snapshots.unit_history(flatten_records(tables.org_unit_files, UNIT_LAYOUT))
    )
    return volumes.historic_district_volumes(
        tables.entries, tables.elements, tables.units, history
    )


def disaggregation_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each element's quarterly volume by option combo."""
    tables = Tables(spark, data_dir)
    return volumes.disaggregation_shares(
        tables.entries, tables.elements, tables.combos, tables.units
    )
