"""Resolve the organisation hierarchy from each unit's stored path, `/country/region/district/facility`.

The hierarchy is flattened on the registry, so entries need a single join regardless of the number of levels.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tallyward.model import FACILITY_LEVEL
from tallyward.operators.resolve import unit_lookup
from tallyward.operators.skew import is_small, skew_aware_join
from tallyward.runtime.scratch import stage

LEVELS = ("country", "region", "district", "facility")


def ancestor_uid(level: str, levels: Sequence[str] = LEVELS) -> Column:
    """Extract the uid at `level` from `unit_path`, or null if the path is too short."""
    return expr(f"get(split(unit_path, '/'), {levels.index(level) + 1})")


def get_unit_ancestors(units: DataFrame, levels: Sequence[str] = LEVELS) -> DataFrame:
    """Return each unit with a `<level>_uid` column for every level."""
    return unit_lookup(units).withColumns(
        {f"{level}_uid": ancestor_uid(level, levels) for level in levels}
    )


def _select_ancestor_records(units: DataFrame, level: str) -> DataFrame:
    """Build an ancestor lookup with `<level>_uid` and a `<level>` struct of the unit's name and registered level."""
    return (
        units.selectExpr("unit_uid", "struct(unit_name, unit_level)")
        .distinct()
        .toDF(f"{level}_uid", level)
    )


def _select_upper_level_records(
    units: DataFrame, level: str, levels: Sequence[str]
) -> DataFrame:
    """Build the ancestor lookup for an upper level, filtering a large registry to the few units referenced there."""
    if is_small(units):
        return _select_ancestor_records(units, level)
    referenced_uids = units.select(
        ancestor_uid(level, levels).alias(f"{level}_uid")
    ).distinct()
    return stage(
        _select_ancestor_records(units, level).join(referenced_uids, f"{level}_uid")
    )


def build_unit_hierarchy(units: DataFrame, levels: Sequence[str] = LEVELS) -> DataFrame:
    """Return each unit with the uid and name of its ancestors, and the level of the lowest one.

    A missing name or level on the lowest ancestor falls back to the unit's own, so a reporting district
    is treated as its own facility. An already flattened registry is returned unchanged, so jobs that
    reuse the hierarchy can materialize it once and pass it in place of the registry.
    """
    if all(f"{level}_name" in units.columns for level in levels):
        return units
    *upper_levels, lowest_level = levels
    ancestors = get_unit_ancestors(units, levels)
    joined = skew_aware_join(
        ancestors,
        _select_ancestor_records(units, lowest_level),
        [f"{lowest_level}_uid"],
    )
    for level in reversed(upper_levels):
        joined = skew_aware_join(
            joined,
            _select_upper_level_records(units, level, levels),
            [f"{level}_uid"],
            keys_like=ancestors,
        )
    return joined.selectExpr(
        "unit_uid",
        "unit_name",
        "unit_level",
        "unit_path",
        *(f"{level}_uid" for level in levels),
        *(f"{level}.unit_name AS {level}_name" for level in upper_levels),
        f"coalesce({lowest_level}.unit_name, unit_name) AS {lowest_level}_name",
        f"coalesce({lowest_level}.unit_level, unit_level) AS {lowest_level}_level",
    )


def get_unit_countries(units: DataFrame) -> DataFrame:
    """Return each unit with its level and `country_name`."""
    joined = skew_aware_join(
        get_unit_ancestors(units, ["country"]),
        _select_upper_level_records(units, "country", LEVELS),
        ["country_uid"],
    )
    return joined.selectExpr(
        "unit_uid", "unit_level", "country.unit_name AS country_name"
    )


def facilities(units: DataFrame) -> DataFrame:
    """Keep the units that are registered at facility level."""
    return units.filter(f"unit_level = {FACILITY_LEVEL}")


def with_hierarchy(
    rows: DataFrame, units: DataFrame, levels: Sequence[str] = LEVELS
) -> DataFrame:
    """Add the columns of `build_unit_hierarchy`, all null for an unknown unit."""
    return skew_aware_join(rows, build_unit_hierarchy(units, levels), ["unit_uid"])


def with_country(
    rows: DataFrame, units: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Add `country_name`, null for an unknown unit or country. See `skew_aware_join` for `keys_like`."""
    return skew_aware_join(
        rows,
        get_unit_countries(units).drop("unit_level"),
        ["unit_uid"],
        keys_like=keys_like,
    )
