"""Data quality jobs that measure reporting completeness, timeliness and validity."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators import (
    completeness,
    coverage,
    estimates,
    profiling,
    reporting,
    versions,
)
from tallyward.sources.tables import Tables


def program_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which expected indicators are missing per facility, program and month."""
    tables = Tables(spark, data_dir)
    return completeness.program_completeness(
        tables.entries, tables.elements, tables.units, tables.programs
    )


def registry_reporting_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's monthly reporting and on-time rates over all its registered facilities."""
    tables = Tables(spark, data_dir)
    return reporting.registry_reporting_rate(tables.entries, tables.units)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every run of consecutive months in which a registered facility did not report."""
    tables = Tables(spark, data_dir)
    return reporting.reporting_gaps(tables.entries, tables.units)


def program_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the elements that programs expect with those that countries report."""
    tables = Tables(spark, data_dir)
    return coverage.program_coverage_audit(
        tables.entries, tables.units, tables.programs
    )


def submitter_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each data entry account by submission volume, coverage and lateness."""
    return profiling.summarize_submitter_activity(Tables(spark, data_dir).entries)


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues by type and quarter for each district, region and country, and overall."""
    tables = Tables(spark, data_dir)
    return profiling.build_quality_scorecard(
        tables.entries, tables.elements, tables.combos, tables.units
    )


def value_loss_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per element, why values are null or suspect after type casting."""
    tables = Tables(spark, data_dir)
    return profiling.summarize_value_loss(tables.entries, tables.elements)


def duplicate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantify how much duplicates and superseded values inflate each country's monthly volume."""
    tables = Tables(spark, data_dir)
    return versions.compute_duplicate_impact(
        tables.entries, tables.elements, tables.units
    )


def correction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the audit trail of every observation with more than one version."""
    return versions.build_correction_history(Tables(spark, data_dir).entries)


def volumes_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each monthly total as of 30, 60, 90 and 180 days after month end."""
    tables = Tables(spark, data_dir)
    return versions.compute_volumes_as_reported(
        tables.entries, tables.elements, tables.units
    )


def approx_distinct_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reporting units and series by country, health area and quarter, with subtotals."""
    tables = Tables(spark, data_dir)
    return estimates.estimate_distinct_reporters(
        tables.entries, tables.units, tables.programs
    )


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and upper percentiles of reporting lag per country and quarter."""
    tables = Tables(spark, data_dir)
    return estimates.compute_lag_percentiles(tables.entries, tables.units)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent raw values of each element, such as zeros, defaults and placeholders."""
    return estimates.find_frequent_values(Tables(spark, data_dir).entries)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of facility reports per country and quarter for on-site audits."""
    tables = Tables(spark, data_dir)
    return estimates.draw_audit_sample(tables.entries, tables.units)
