"""The Parquet input tables: five flat tables, three archives of JSON export files and the validation rules."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyward.model import Lookups

_REFERENCE_TYPE = "STRUCT<uid: STRING, title: STRING>"
_TIMESTAMP_FIELDS = "created STRING, last_updated STRING"

ENTRY_SCHEMA = f"""
    element_uid STRING, period_code STRING, unit_uid STRING, combo_uid STRING, attribute_uid STRING,
    raw_value STRING, stored_by STRING, {_TIMESTAMP_FIELDS}, comment_text STRING, followup BOOLEAN, received_on DATE"""
ELEMENT_SCHEMA = f"""
    element_uid STRING, element_name STRING, short_name STRING, element_code STRING, value_type STRING,
    domain_type STRING, aggregation_type STRING, zero_is_significant BOOLEAN, category_combo {_REFERENCE_TYPE},
    element_groups ARRAY<{_REFERENCE_TYPE}>, {_TIMESTAMP_FIELDS}"""
COMBO_SCHEMA = f"combo_uid STRING, combo_name STRING, {_TIMESTAMP_FIELDS}"
UNIT_SCHEMA = f"""
    unit_uid STRING, unit_name STRING, short_name STRING, unit_code STRING, unit_level INT, unit_path STRING,
    parent_unit {_REFERENCE_TYPE}, unit_groups ARRAY<{_REFERENCE_TYPE}>, {_TIMESTAMP_FIELDS}"""
PROGRAM_SCHEMA = f"""
    program_uid STRING, program_name STRING, short_name STRING, health_area STRING, country STRING,
    reporting_frequency STRING, element_uids ARRAY<STRING>, {_TIMESTAMP_FIELDS}"""
DELIVERY_SCHEMA = "file_id BIGINT, file_name STRING, received_on DATE, json_text STRING"
SNAPSHOT_SCHEMA = (
    "file_id BIGINT, file_name STRING, snapshot_date DATE, json_text STRING"
)
RULE_SCHEMA = f"""
    rule_id BIGINT, rule_name STRING, left_element_uid STRING, comparison STRING, right_element_uid STRING, {_TIMESTAMP_FIELDS}"""

TABLE_SCHEMAS = {
    "data_values": ENTRY_SCHEMA,
    "data_elements": ELEMENT_SCHEMA,
    "option_combos": COMBO_SCHEMA,
    "org_units": UNIT_SCHEMA,
    "health_programs": PROGRAM_SCHEMA,
    "value_files": DELIVERY_SCHEMA,
    "metadata_files": SNAPSHOT_SCHEMA,
    "org_unit_files": SNAPSHOT_SCHEMA,
    "validation_rules": RULE_SCHEMA,
}


def _lazy_table(name: str) -> cached_property:
    return cached_property(lambda tables: tables.read(name))


class Tables:
    """Reader for a folder that holds each input table as `<name>.parquet`. Tables are loaded lazily on first access."""

    entries = _lazy_table("data_values")
    elements = _lazy_table("data_elements")
    combos = _lazy_table("option_combos")
    units = _lazy_table("org_units")
    programs = _lazy_table("health_programs")
    value_files = _lazy_table("value_files")
    metadata_files = _lazy_table("metadata_files")
    org_unit_files = _lazy_table("org_unit_files")
    rules = _lazy_table("validation_rules")

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    @property
    def lookups(self) -> Lookups:
        return Lookups(self.elements, self.combos, self.units, self.programs)
