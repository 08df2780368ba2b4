"""Standard warehouse reports, available individually and as two published sets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyward.operators import (
    completeness,
    coverage,
    hierarchy,
    reporting,
    resolve,
    row_trends,
    star,
    versions,
    volumes,
)
from tallyward.operators.fact_sequences import FactSequences
from tallyward.operators.skew import is_small
from tallyward.operators.unions import union_all
from tallyward.runtime.scratch import stage
from tallyward.runtime.threads import memoize_action
from tallyward.sources.tables import Tables
from tallyward.stores.folder import Builders, OutputFolder


def _build_reporting_fact(tables: Tables) -> DataFrame:
    return star.build_reporting_fact(
        tables.entries,
        tables.elements,
        hierarchy.build_unit_hierarchy(tables.units),
        tables.programs,
    )


def _build_national_fact(tables: Tables) -> DataFrame:
    return star.build_reporting_fact(
        tables.entries,
        tables.elements,
        hierarchy.get_unit_countries(tables.units),
        tables.programs,
    )


def _materialize_if_expensive(fact: DataFrame, tables: Tables) -> DataFrame:
    """Materialize a reused fact table if the registry join needs a shuffle. Otherwise it is cheap to recompute."""
    return fact if is_small(tables.units) else stage(fact)


def _compute_facility_completeness(tables: Tables) -> DataFrame:
    return completeness.facility_completeness(
        tables.entries, tables.elements, tables.units, tables.programs
    )


def facility_completeness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write completeness per facility and period: usable values relative to the country's expected indicators."""
    return OutputFolder(spark, output_dir).write(
        "facility_completeness", _compute_facility_completeness(Tables(spark, data_dir))
    )


def expected_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure facility completeness counting each expected indicator once, so duplicates cannot inflate it."""
    tables = Tables(spark, data_dir)
    return completeness.facility_completeness(
        tables.entries,
        tables.elements,
        tables.units,
        tables.programs,
        count="distinct_expected",
    )


def mom_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fact row's percent change from the previous row of the same element and district."""
    key_columns = [
        "element_uid",
        "district_name",
        "period_code",
        "unit_uid",
        *row_trends.TIE_BREAKERS,
    ]
    tables = Tables(spark, data_dir)
    return row_trends.mom_change(
        _materialize_if_expensive(
            _build_reporting_fact(tables).select(*key_columns, "typed_value"), tables
        )
    )


def rolling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling average over the current and two preceding fact rows per unit and element."""
    key_columns = ["unit_uid", "element_uid", "period_code", *row_trends.TIE_BREAKERS]
    tables = Tables(spark, data_dir)
    return row_trends.rolling_average(
        _materialize_if_expensive(
            _build_national_fact(tables).select(*key_columns, "typed_value"), tables
        )
    )


def country_reporting_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each country's facilities that reported in each period."""
    tables = Tables(spark, data_dir)
    return reporting.country_reporting_rate(
        reporting.placed_unit_periods(tables.entries, tables.units)
    )


def zero_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zero values per facility and health area. This is the full list that `top_underreporting` ranks."""
    return reporting.zero_counts(_build_reporting_fact(Tables(spark, data_dir)))


def top_underreporting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five facilities with the most zero values in each health area."""
    return reporting.top_underreporting(_build_reporting_fact(Tables(spark, data_dir)))


def underreporting_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five facilities with the most unreported or all-zero months in each health area."""
    return reporting.underreporting_by_month(
        _build_reporting_fact(Tables(spark, data_dir))
    )


def service_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the service volume per health area and quarter across all countries."""
    return volumes.service_volumes(_build_national_fact(Tables(spark, data_dir)))


def clean_service_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `service_volumes` excluding duplicates, superseded entries and non-additive elements such as rates."""
    tables = Tables(spark, data_dir)
    values = versions.get_current_usable_values(
        tables.entries, resolve.filter_additive_elements(tables.elements)
    )
    values_with_country = hierarchy.with_country(
        values, tables.units, keys_like=tables.entries
    )
    return volumes.service_volumes(
        star.with_program(values_with_country, tables.programs)
    )


def country_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average facility completeness per country and period."""
    return completeness.country_completeness(
        _compute_facility_completeness(Tables(spark, data_dir))
    )


def low_completeness_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the countries whose completeness was below 80 percent in at least three periods."""
    return completeness.low_completeness_countries(
        country_completeness(spark, data_dir)
    )


def low_completeness_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the countries whose completeness was below 80 percent for three or more consecutive months."""
    return completeness.low_completeness_streaks(country_completeness(spark, data_dir))


def coverage_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a wide 0/1 matrix of the elements reported in each country, and return it unpivoted."""
    tables = Tables(spark, data_dir)
    matrix = coverage.coverage_matrix(
        coverage.reported_pairs(tables.entries, tables.units)
    )
    return coverage.matrix_cells(
        OutputFolder(spark, output_dir).write("coverage_matrix", matrix)
    )


def get_program_report_builders(fact: DataFrame) -> Builders:
    """Return builders for the four program reports, keyed by dataset name."""
    sequences = FactSequences(fact)
    return {
        "mom_change": lambda: row_trends.mom_change(fact, sequences),
        "rolling_average": lambda: row_trends.rolling_average(
            fact, sequences=sequences
        ),
        "country_reporting_rate": lambda: reporting.country_reporting_rate(fact),
        "top_underreporting": lambda: reporting.top_underreporting(fact),
    }


def get_cross_country_report_builders(
    fact: DataFrame, completeness_by_facility: DataFrame
) -> Builders:
    """Return builders for the four cross-country reports, keyed by dataset name."""
    get_country_completeness = memoize_action(
        lambda: stage(completeness.country_completeness(completeness_by_facility))
    )
    return {
        "service_volumes": lambda: volumes.service_volumes(fact),
        "country_completeness": get_country_completeness,
        "coverage_matrix": lambda: coverage.coverage_matrix(fact),
        "low_completeness_countries": lambda: completeness.low_completeness_countries(
            get_country_completeness()
        ),
    }


def publish_program_analytics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the four program reports and return control totals for the written data."""
    tables = Tables(spark, data_dir)
    fact = _materialize_if_expensive(
        star.build_fact(tables.entries, tables.lookups), tables
    )
    outputs = OutputFolder(spark, output_dir).write_all(
        get_program_report_builders(fact)
    )
    measures = {
        "mom_change": F.abs("mom_pct"),
        "rolling_average": F.abs("rolling_3m_avg"),
        "country_reporting_rate": col("reporting_rate_percent"),
        "top_underreporting": col("zero_periods"),
    }
    return _compute_control_totals(outputs, measures)


def publish_cross_country_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the four cross-country reports and return control totals for the written data."""
    tables = Tables(spark, data_dir)
    builders = get_cross_country_report_builders(
        _build_national_fact(tables), _compute_facility_completeness(tables)
    )
    outputs = OutputFolder(spark, output_dir).write_all(builders)
    cells = coverage.matrix_cells(outputs["coverage_matrix"])
    outputs["coverage_matrix"] = cells.groupBy("element_uid").agg(
        F.sum("covered").alias("countries")
    )
    measures = {
        "service_volumes": col("total_service_volume"),
        "country_completeness": col("avg_completeness_percent"),
        "coverage_matrix": col("countries"),
        "low_completeness_countries": col("low_periods"),
    }
    return _compute_control_totals(outputs, measures).drop("filled_count")


def _compute_control_totals(
    reports: dict[str, DataFrame], measures: dict[str, Column]
) -> DataFrame:
    return union_all(
        reports[name].agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            count(measure).alias("filled_count"),
            F.sum(measure).cast("double").alias("measure_total"),
        )
        for name, measure in measures.items()
    )
