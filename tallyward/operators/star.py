"""The star schema: the service delivery fact table and its four dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import substring

from tallyward.functions import periods
from tallyward.model import OBSERVATION_KEY, Lookups
from tallyward.operators import hierarchy, quality, resolve
from tallyward.operators.ingest import shuffle_compacted_entries, filter_valid_entries
from tallyward.operators.month_tasks import MonthTasks
from tallyward.operators.skew import (
    broadcast_if_small,
    find_skewed_keys,
    is_small,
    skew_aware_join,
)


def program_bridge(programs: DataFrame) -> DataFrame:
    """Explode each program's expected elements into one row per item, keeping duplicates and nulls."""
    return programs.selectExpr(
        "* EXCEPT (element_uids)", "explode(element_uids) AS element_uid"
    )


def with_program(rows: DataFrame, programs: DataFrame) -> DataFrame:
    """Left join rows to the program bridge on element and country.

    A row with two matches appears twice; an unmatched row appears once, with null `program_uid` and
    `health_area`.
    """
    bridge = program_bridge(programs).selectExpr(
        "element_uid", "country AS country_name", "program_uid", "health_area"
    )
    return skew_aware_join(rows, bridge, ["element_uid", "country_name"])


def build_reporting_fact(
    entries: DataFrame, elements: DataFrame, unit_lookup: DataFrame, programs: DataFrame
) -> DataFrame:
    """Build the fact table without `combo_name`, which no report needs. Entries with unknown uids are kept.

    `unit_lookup` comes from `hierarchy.build_unit_hierarchy`, or from `hierarchy.get_unit_countries` if only the
    country is needed.
    """
    return with_program(
        enrich_entries(
            skew_aware_join(filter_valid_entries(entries), unit_lookup, ["unit_uid"]),
            elements,
        ),
        programs,
    )


def enrich_entries(entries: DataFrame, elements: DataFrame) -> DataFrame:
    """Add the columns that do not depend on the org unit: element attributes, typed value, dates and quality flags."""
    return (
        resolve.with_element(entries, elements)
        .transform(quality.with_typed_value)
        .transform(quality.with_flags)
        .withColumn("year_month", periods.year_month("period_start"))
    )


def build_fact(entries: DataFrame, lookups: Lookups) -> DataFrame:
    """Build the full fact table: valid entries joined to all lookups, with typed values and quality flags."""
    fact = build_reporting_fact(
        entries,
        lookups.elements,
        hierarchy.build_unit_hierarchy(lookups.units),
        lookups.programs,
    )
    return resolve.with_combo(fact, lookups.combos)


def build_fact_by_month(entries: DataFrame, lookups: Lookups) -> DataFrame:
    """Like `build_fact`, but distributed for a partitioned write: one task for a small month, many for a large one.

    Entries are shuffled once, before the lookup joins triple the row width. Full fact rows are shuffled only if a
    lookup other than the unit registry is too large to broadcast, or if duplicates skew the observation key.
    """
    if all(map(is_small, lookups)):
        entries_with_period = entries.withColumn(
            "period_start", periods.period_start("period_code")
        )
        return build_fact(
            shuffle_compacted_entries(
                entries_with_period, lambda rows: rows.hint("rebalance", "period_start")
            ),
            lookups,
        )
    valid_entries = filter_valid_entries(entries)
    other_lookups = (lookups.elements, lookups.combos, lookups.programs)
    if not all(map(is_small, other_lookups)) or find_skewed_keys(
        valid_entries, OBSERVATION_KEY
    ):
        return build_fact(entries, lookups).hint(
            "rebalance", "health_area", "year_month"
        )
    tasks = MonthTasks(valid_entries)
    entries_with_hierarchy = tasks.place(
        tasks.entries, hierarchy.build_unit_hierarchy(lookups.units)
    ).drop("_task")
    return resolve.with_combo(
        with_program(
            enrich_entries(entries_with_hierarchy, lookups.elements), lookups.programs
        ),
        lookups.combos,
    )


def dim_data_element(elements: DataFrame) -> DataFrame:
    """Build the data element dimension, including elements that are never reported."""
    return resolve.element_lookup(elements)


def dim_org_unit(entries: DataFrame, units: DataFrame) -> DataFrame:
    """Build the dimension of reporting units with their ancestor names. Unknown units have null attributes."""
    unit_lookup = hierarchy.build_unit_hierarchy(units).select(
        "unit_uid",
        "facility_name",
        "district_name",
        "region_name",
        "country_name",
        "facility_level",
    )
    reporting_units = filter_valid_entries(entries).select("unit_uid").distinct()
    return reporting_units.join(
        broadcast_if_small(unit_lookup), "unit_uid", "left"
    ).distinct()


def dim_period(entries: DataFrame) -> DataFrame:
    """Build the dimension of period codes in use. Month bounds and calendar labels are null for non-monthly codes."""
    period_codes = quality.with_period(
        filter_valid_entries(entries).select("period_code").distinct()
    )
    year_month = periods.year_month("period_start")
    return period_codes.withColumns(
        {
            "year_label": substring(year_month, 1, 4),
            "month_label": substring(year_month, 6, 2),
            "year_month": year_month,
            "quarter_label": periods.quarter_label("period_start"),
        }
    )


def dim_program(programs: DataFrame) -> DataFrame:
    """Build the program dimension, leaving each list of expected elements unchanged."""
    return programs.selectExpr(
        "program_uid", "health_area", "country", "element_uids AS expected_elements"
    )
