"""Jobs for metadata stewards: archived snapshots, drift, unit history and registry audits."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators import registry, resolve, snapshots, star
from tallyward.operators.ingest import filter_valid_entries
from tallyward.sources.exports import (
    COMBO_LAYOUT,
    ELEMENT_LAYOUT,
    PROGRAM_LAYOUT,
    UNIT_LAYOUT,
    get_latest_archived_records,
    flatten_records,
)
from tallyward.sources.tables import Tables
from tallyward.stores.folder import OutputFolder
from tallyward.stores.unit_history import UnitHistory


def load_metadata_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the element and option combo lookups for every archived snapshot."""
    files = Tables(spark, data_dir).metadata_files
    outputs = OutputFolder(spark, output_dir).write_all(
        {
            "element_lookup": lambda: snapshots.element_listing(
                flatten_records(files, ELEMENT_LAYOUT)
            ),
            "combo_lookup": lambda: snapshots.combo_listing(
                flatten_records(files, COMBO_LAYOUT)
            ),
        }
    )
    return outputs["element_lookup"].unionByName(
        outputs["combo_lookup"], allowMissingColumns=True
    )


def load_org_unit_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the unit lookup for every archived registry snapshot."""
    unit_lookup = snapshots.unit_listing(
        flatten_records(Tables(spark, data_dir).org_unit_files, UNIT_LAYOUT)
    )
    return OutputFolder(spark, output_dir).write("unit_lookup", unit_lookup)


def load_program_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the programs and program-element bridge table for every archived snapshot, and return the bridge."""
    programs = flatten_records(
        Tables(spark, data_dir).metadata_files, PROGRAM_LAYOUT
    ).select("snapshot_date", *PROGRAM_LAYOUT.columns)
    builders = {
        "programs": lambda: programs,
        "program_bridge": lambda: star.program_bridge(programs),
    }
    return OutputFolder(spark, output_dir).write_all(builders)["program_bridge"]


def metadata_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the metadata that was added, removed or changed since the latest archived snapshot."""
    tables = Tables(spark, data_dir)
    elements, combos, units = get_latest_archived_records(
        tables.metadata_files,
        tables.org_unit_files,
        ELEMENT_LAYOUT,
        COMBO_LAYOUT,
        UNIT_LAYOUT,
    )
    archived_state = snapshots.metadata_state(
        element=elements, combo=combos, unit=units
    )
    current_state = snapshots.metadata_state(
        element=tables.elements, combo=tables.combos, unit=tables.units
    )
    return OutputFolder(spark, output_dir).write(
        "metadata_drift", snapshots.metadata_drift(archived_state, current_state)
    )


def unresolved_uid_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each unresolved uid with its frequency in the data and its latest archived record."""
    tables = Tables(spark, data_dir)
    unresolved = resolve.find_unresolved_entries(
        filter_valid_entries(tables.entries),
        tables.elements,
        tables.combos,
        tables.units,
    )
    archived_names = snapshots.listed_names(
        element=flatten_records(tables.metadata_files, ELEMENT_LAYOUT),
        combo=flatten_records(tables.metadata_files, COMBO_LAYOUT),
        unit=flatten_records(tables.org_unit_files, UNIT_LAYOUT),
    )
    return resolve.build_uid_worklist(unresolved, archived_names)


def org_unit_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the SCD Type 2 unit dimension from the registry snapshots.

    The first run backfills all snapshots but the latest in one pass. After that, each new snapshot
    is merged as a batch of closed and opened versions. A snapshot is merged again if its files change.
    """
    history = UnitHistory(OutputFolder(spark, output_dir))
    history.merge(Tables(spark, data_dir).org_unit_files)
    return history.read()


def org_ancestor_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all ancestors of every unit by following parent links."""
    return registry.build_ancestor_closure(Tables(spark, data_dir).units)


def org_path_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild paths and levels from parent links to find stale paths, orphans and cycles."""
    return registry.audit_unit_paths(Tables(spark, data_dir).units)


def duplicate_facility_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate facility registrations, which inflate the expected report count."""
    return registry.find_duplicate_facility_groups(Tables(spark, data_dir).units)
