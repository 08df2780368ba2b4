"""Domain model and constants shared by all jobs.

An *entry* is a single value as submitted by a facility. An *observation* is the measurement it records;
duplicates and corrections give it multiple entries. A *series* is one indicator at one unit over time.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

REQUIRED_FIELDS = ["element_uid", "period_code", "unit_uid"]
OBSERVATION_KEY = [*REQUIRED_FIELDS, "combo_uid", "attribute_uid"]
ENTRY_COLUMNS = [
    *OBSERVATION_KEY,
    "raw_value",
    "stored_by",
    "created",
    "last_updated",
    "comment_text",
    "followup",
]
SERIES_KEY = ["unit_uid", "element_uid"]
REPORT_KEY = ["unit_uid", "period_code"]

# Level of a facility in the organisation hierarchy, where the country is level 1.
FACILITY_LEVEL = 4
# A monthly report is due this many days after month end.
GRACE_DAYS = 60
# Completeness below this percentage counts as low.
COMPLETENESS_TARGET = 80


class Lookups(NamedTuple):
    """Metadata lookup tables for resolving the uids in an entry."""

    elements: DataFrame
    combos: DataFrame
    units: DataFrame
    programs: DataFrame
