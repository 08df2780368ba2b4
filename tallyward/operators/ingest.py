"""Validate incoming entries and quarantine those missing an element, period or unit."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
)

from tallyward.functions import periods
from tallyward.model import ENTRY_COLUMNS, REQUIRED_FIELDS


def is_quarantined() -> Column:
    """Check whether any required field is null. Empty strings and unknown uids are not quarantined."""
    return expr(" OR ".join(f"{field} IS NULL" for field in REQUIRED_FIELDS))


def filter_valid_entries(entries: DataFrame) -> DataFrame:
    """Return the entries that are not quarantined, without deduplicating."""
    return entries.filter(~is_quarantined())


def quarantined_entries(entries: DataFrame) -> DataFrame:
    """Return the quarantined entries, listing their null required fields in `missing_fields`."""
    missing_fields = [
        expr(f"IF({field} IS NULL, '{field}', NULL)") for field in REQUIRED_FIELDS
    ]
    return entries.filter(is_quarantined()).select(
        *ENTRY_COLUMNS, concat_ws(",", *missing_fields).alias("missing_fields")
    )


def count_entries(entries: DataFrame) -> DataFrame:
    """Return a single row with the total, quarantined and valid entry counts."""
    return entries.agg(
        count("*").alias("entry_count"),
        count_if(is_quarantined()).alias("quarantined_count"),
        count_if(~is_quarantined()).alias("valid_count"),
    )


def is_in_affected_months(entries: DataFrame) -> Column:
    """Check whether `period_code` is a month with valid `entries`. All non-monthly codes share one extra bucket."""
    month = coalesce(periods.period_start("period_code").cast("string"), lit(""))
    return month.isin(filter_valid_entries(entries).agg(collect_set(month)).first()[0])


def group_columns_for_compression(entries: DataFrame) -> DataFrame:
    """Reorder columns so that those nearly constant within a report are adjacent, improving shuffle compression."""
    report_columns = [
        "period_code",
        "unit_uid",
        "district_name",
        "attribute_uid",
        "stored_by",
        "created",
        "last_updated",
    ]
    return entries.select(
        sorted(entries.columns, key=lambda name: [*report_columns, name].index(name))
    )


def shuffle_compacted_entries(
    entries: DataFrame, shuffle: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `shuffle` to entries, shuffling only one of the two identical timestamps of unedited entries."""
    if not {"created", "last_updated"} <= set(entries.columns):
        return shuffle(group_columns_for_compression(entries))
    # An empty string is the sentinel for a duplicate timestamp, so flag the values that were already empty.
    encoded_columns = (
        "IF(created = last_updated, '', created) AS _first_stamp",
        "created <=> '' AS _was_empty",
    )
    shuffled = shuffle(
        group_columns_for_compression(
            entries.selectExpr("* EXCEPT (created)", *encoded_columns)
        )
    )
    created = expr(
        "IF(_first_stamp = '' AND NOT _was_empty, last_updated, _first_stamp)"
    )
    return shuffled.withColumn("created", created).select(entries.columns)
