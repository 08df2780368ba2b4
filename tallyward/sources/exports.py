"""Parse and flatten JSON exports, given as one row per file with its contents in `json_text`.

A file is readable only if it contains exactly one well-formed JSON object. Truncated downloads and error pages
yield no records and never fail a job.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, from_json, sort_array

from tallyward.model import Lookups
from tallyward.operators.skew import repartition_small_input
from tallyward.runtime.scratch import stage
from tallyward.runtime.threads import run_concurrently

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_REFERENCE_TYPE = "STRUCT<id: STRING, name: STRING>"


@dataclass(frozen=True)
class RecordLayout:
    """Layout of a record array in an export: the array name and a mapping of output column to (JSON field, type)."""

    array: str
    columns: dict[str, tuple[str, str]]

    @property
    def schema(self) -> str:
        fields = ", ".join(
            f"`{field}`: {data_type}" for field, data_type in self.columns.values()
        )
        return f"{self.array}: ARRAY<STRUCT<{fields}>>"


# Column-to-field mappings for the export format.
ENTRY_LAYOUT = RecordLayout(
    "dataValues",
    {
        "element_uid": ("dataElement", "STRING"),
        "period_code": ("period", "STRING"),
        "unit_uid": ("orgUnit", "STRING"),
        "combo_uid": ("categoryOptionCombo", "STRING"),
        "attribute_uid": ("attributeOptionCombo", "STRING"),
        "raw_value": ("value", "STRING"),
        "stored_by": ("storedBy", "STRING"),
        "created": ("created", "STRING"),
        "last_updated": ("lastUpdated", "STRING"),
        "comment_text": ("comment", "STRING"),
        "followup": ("followup", "STRING"),
    },
)
ELEMENT_LAYOUT = RecordLayout(
    "dataElements",
    {
        "element_uid": ("id", "STRING"),
        "element_name": ("name", "STRING"),
        "value_type": ("valueType", "STRING"),
        "aggregation_type": ("aggregationType", "STRING"),
        "zero_is_significant": ("zeroIsSignificant", "BOOLEAN"),
        "category_combo": ("categoryCombo", _REFERENCE_TYPE),
        "element_groups": ("dataElementGroups", f"ARRAY<{_REFERENCE_TYPE}>"),
    },
)
COMBO_LAYOUT = RecordLayout(
    "categoryOptionCombos",
    {"combo_uid": ("id", "STRING"), "combo_name": ("name", "STRING")},
)
UNIT_LAYOUT = RecordLayout(
    "organisationUnits",
    {
        "unit_uid": ("id", "STRING"),
        "unit_name": ("name", "STRING"),
        "unit_code": ("code", "STRING"),
        "unit_level": ("level", "INT"),
        "unit_path": ("path", "STRING"),
        "parent_unit": ("parent", _REFERENCE_TYPE),
        "unit_groups": ("groups", f"ARRAY<{_REFERENCE_TYPE}>"),
    },
)
PROGRAM_LAYOUT = RecordLayout(
    "programs",
    {
        "program_uid": ("id", "STRING"),
        "program_name": ("name", "STRING"),
        "health_area": ("healthArea", "STRING"),
        "country": ("country", "STRING"),
        "reporting_frequency": ("reportingFrequency", "STRING"),
        "element_uids": ("dataElements", "ARRAY<STRING>"),
    },
)


def _parse_json_with_sentinel(*fields: str) -> Column:
    """Parse `json_text` inside an `items` array, followed by a sentinel that holds its byte length in `_frame_end`."""
    wrapped_json = expr(
        """concat('{"items":[', json_text, ',{"_frame_end":', string(octet_length(json_text)), '}]}')"""
    )
    schema = f"items ARRAY<STRUCT<{', '.join([*fields, '_frame_end: INT'])}>>, _trouble STRING"
    return from_json(
        wrapped_json, schema, _STRICT_JSON | {"columnNameOfCorruptRecord": "_trouble"}
    )


def parse_files(files: DataFrame, layout: RecordLayout) -> DataFrame:
    """Parse each file, adding an `is_readable` flag and a `records` array.

    Spark's parser ignores content after the first JSON value, so the text is wrapped with a trailing sentinel that
    must parse intact. The parser also continues past errors, so files flagged as corrupt (and only those) get a
    second, syntax-only parse to distinguish malformed JSON from a field type mismatch.
    """
    expected_sentinels = expr("array(NULL, octet_length(json_text))")
    has_valid_sentinel = expr("get(_parsed.items, 0) IS NOT NULL") & col(
        "_parsed.items._frame_end"
    ).eqNullSafe(expected_sentinels)
    is_well_formed = col("_parsed._trouble").isNull() | _parse_json_with_sentinel()[
        "items"
    ]["_frame_end"].eqNullSafe(expected_sentinels)
    return (
        files.withColumn("_parsed", _parse_json_with_sentinel(layout.schema))
        .withColumn("is_readable", has_valid_sentinel & is_well_formed)
        .withColumn(
            "records",
            expr(f"IF(is_readable, get(_parsed.items, 0).{layout.array}, NULL)"),
        )
        .drop("_parsed")
    )


def flatten_records(files: DataFrame, layout: RecordLayout) -> DataFrame:
    """Return one row per record in the flat table format, with its source file's columns and its `position` in that file."""
    return (
        _flatten_records_outer(files, layout)
        .filter("position IS NOT NULL")
        .drop("is_readable")
    )


def _flatten_records_outer(files: DataFrame, layout: RecordLayout) -> DataFrame:
    file_columns = [
        *(name for name in files.columns if name != "json_text"),
        "is_readable",
    ]
    field_exprs = [
        f"CAST(record.`{field}` AS {data_type.replace(_REFERENCE_TYPE, 'STRUCT<uid: STRING, title: STRING>')}) AS {column}"
        for column, (field, data_type) in layout.columns.items()
    ]
    # With an inner explode, Spark would add a filter for empty arrays that parses every file again.
    return (
        parse_files(files, layout)
        .selectExpr(*file_columns, "posexplode_outer(records) AS (position, record)")
        .selectExpr(*file_columns, "position", *field_exprs)
    )


def flatten_deliveries(value_files: DataFrame) -> DataFrame:
    """Flatten value exports into entries with `is_readable` and `position`.

    A file with no entries yields one row with a null `position`.
    `followup` may be a JSON boolean or its string equivalent.
    """
    followup = expr("CASE followup WHEN 'true' THEN true WHEN 'false' THEN false END")
    return _flatten_records_outer(
        repartition_small_input(value_files, "file_id"), ENTRY_LAYOUT
    ).withColumn("followup", followup)


def flatten_entries(value_files: DataFrame) -> DataFrame:
    """Flatten value exports into one row per entry."""
    return (
        flatten_deliveries(value_files)
        .filter("position IS NOT NULL")
        .drop("is_readable", "position")
    )


def latest_records(files: DataFrame, layout: RecordLayout) -> DataFrame:
    """Return the records of the latest non-empty snapshot. Older snapshots are parsed only if newer ones have no records.

    The result is staged so that downstream joins get accurate size statistics and do not parse the JSON again.
    """
    for snapshot_date in files.agg(
        sort_array(collect_set("snapshot_date"), asc=False)
    ).first()[0] or [None]:
        records = stage(
            flatten_records(files.filter(col("snapshot_date") == snapshot_date), layout)
        )
        if not records.isEmpty():
            break
    return records


def get_latest_archived_records(
    metadata_files: DataFrame, org_unit_files: DataFrame, *layouts: RecordLayout
) -> list[DataFrame]:
    """Return `latest_records` for each of the given metadata layouts."""
    sources = [
        org_unit_files if layout is UNIT_LAYOUT else metadata_files
        for layout in layouts
    ]
    return run_concurrently(
        metadata_files.sparkSession,
        [partial(latest_records, *args) for args in zip(sources, layouts)],
    )


def build_lookups_from_archive(
    metadata_files: DataFrame, org_unit_files: DataFrame
) -> Lookups:
    """Build the lookup tables from the latest readable snapshot of each metadata type."""
    return Lookups(
        *get_latest_archived_records(
            metadata_files,
            org_unit_files,
            ELEMENT_LAYOUT,
            COMBO_LAYOUT,
            UNIT_LAYOUT,
            PROGRAM_LAYOUT,
        )
    )
