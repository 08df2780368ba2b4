"""Look up the element, option combo and unit of each entry, and find unresolved uids.

Uids must match exactly. Identical lookup rows are deduplicated; conflicting records for a uid each produce a match.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, min_by

from tallyward.operators.skew import is_small, skew_aware_join
from tallyward.runtime.scratch import stage

# Entity types that an entry references; the foreign key for each is the column `<kind>_uid`.
LOOKUP_KINDS = ("element", "combo", "unit")


def element_lookup(elements: DataFrame) -> DataFrame:
    """Return the distinct uid, name and value type of all elements."""
    return elements.select("element_uid", "element_name", "value_type").distinct()


def combo_lookup(combos: DataFrame) -> DataFrame:
    """Return the distinct uid and name of all option combos."""
    return combos.select("combo_uid", "combo_name").distinct()


def unit_lookup(units: DataFrame) -> DataFrame:
    """Return the distinct uid, name, level and path of all units."""
    return units.select("unit_uid", "unit_name", "unit_level", "unit_path").distinct()


def with_element(rows: DataFrame, elements: DataFrame) -> DataFrame:
    """Add `element_name` and `value_type`, null for an unknown element."""
    return skew_aware_join(rows, element_lookup(elements), ["element_uid"])


def with_combo(rows: DataFrame, combos: DataFrame) -> DataFrame:
    """Add `combo_name`, null for an unknown combo."""
    return skew_aware_join(rows, combo_lookup(combos), ["combo_uid"])


def with_unit(rows: DataFrame, units: DataFrame) -> DataFrame:
    """Add `unit_name`, `unit_level` and `unit_path`, null for an unknown unit."""
    return skew_aware_join(rows, unit_lookup(units), ["unit_uid"])


def of_elements(rows: DataFrame, elements: DataFrame) -> DataFrame:
    """Filter rows to the given elements, adding `value_type` and `aggregation_type`."""
    element_types = elements.select(
        "element_uid", "value_type", "aggregation_type"
    ).distinct()
    return skew_aware_join(rows, element_types, ["element_uid"], "inner")


def filter_additive_elements(elements: DataFrame) -> DataFrame:
    """Return the elements whose values can be summed, which excludes rates and free text."""
    return elements.filter("aggregation_type = 'SUM'")


def flag_unknown_uids(rows: DataFrame, **lookups: DataFrame) -> DataFrame:
    """Add an `is_unknown_<kind>` flag for each lookup table passed as `<kind>=table`. Null uids count as unknown."""
    for kind, lookup in lookups.items():
        known_uids = lookup.selectExpr(f"{kind}_uid", "true AS _is_known").distinct()
        rows = skew_aware_join(rows, known_uids, [f"{kind}_uid"]).selectExpr(
            "* EXCEPT (_is_known)", f"_is_known IS NULL AS is_unknown_{kind}"
        )
    return rows


def flag_unknown_units(rows: DataFrame, units: DataFrame) -> DataFrame:
    """Add `is_unknown_unit`. For a large registry, join the usually few unmatched uids to avoid shuffling `rows`."""
    if is_small(units):
        return flag_unknown_uids(rows, unit=units)
    unmatched_uids = stage(
        rows.selectExpr("unit_uid", "true AS _is_stray")
        .distinct()
        .join(units, "unit_uid", "anti")
    )
    is_unknown = "_is_stray IS NOT NULL OR unit_uid IS NULL AS is_unknown_unit"
    return skew_aware_join(rows, unmatched_uids, ["unit_uid"]).selectExpr(
        "* EXCEPT (_is_stray)", is_unknown
    )


def find_unresolved_entries(
    valid_entries: DataFrame, elements: DataFrame, combos: DataFrame, units: DataFrame
) -> DataFrame:
    """Return one row per entry and failed lookup, with the `kind` that failed. Checks all three kinds in one pass."""
    failed_kinds = ", ".join(
        f"IF(is_unknown_{kind}, '{kind}', NULL)" for kind in LOOKUP_KINDS
    )
    return (
        flag_unknown_uids(
            flag_unknown_units(valid_entries, units), element=elements, combo=combos
        )
        .filter(" OR ".join(f"is_unknown_{kind}" for kind in LOOKUP_KINDS))
        .selectExpr(
            f"explode(array_compact(array({failed_kinds}))) AS kind",
            *valid_entries.columns,
        )
    )


def count_unresolved_entries(unresolved: DataFrame) -> DataFrame:
    """Return a single row with the number of unresolved entries of each kind."""
    return unresolved.selectExpr(
        *(f"count_if(kind = '{kind}') AS unresolved_{kind}s" for kind in LOOKUP_KINDS)
    )


def build_uid_worklist(unresolved: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each unknown uid with its usage statistics and its latest listing in the archive.

    `listings` has the columns `kind`, `uid`, `snapshot_date` and `item_name`.
    """
    failed_uid = (
        "CASE kind "
        + " ".join(f"WHEN '{kind}' THEN {kind}_uid" for kind in LOOKUP_KINDS)
        + " END AS uid"
    )
    usage_stats = unresolved.groupBy("kind", expr(failed_uid)).agg(
        count("*").alias("row_count"),
        count_distinct("unit_uid").alias("unit_count"),
        F.min("received_on").alias("first_received"),
        F.max("received_on").alias("last_received"),
    )
    listing_sort_key = expr(
        "struct(-unix_date(snapshot_date), item_name IS NULL, item_name)"
    )
    latest_listings = listings.groupBy("kind", "uid").agg(
        F.max("snapshot_date").alias("last_listed"),
        min_by("item_name", listing_sort_key).alias("last_name"),
    )
    return usage_stats.join(latest_listings, ["kind", "uid"], "left")
