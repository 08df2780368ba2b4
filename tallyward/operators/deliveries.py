"""Audit delivered export files: parse status, entry counts and duplicate detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tallyward.model import REQUIRED_FIELDS
from tallyward.operators.skew import skew_aware_join, repartition_small_input
from tallyward.sources.exports import ENTRY_LAYOUT, parse_files


def inspect_files(value_files: DataFrame) -> DataFrame:
    """Return each file's status, entry counts and SHA-256 `digest`. Raw text is kept only for unreadable files."""
    status_expr = "CASE WHEN NOT is_readable THEN 'unreadable' WHEN size(records) = 0 THEN 'no_entries' ELSE 'ok' END"
    missing_field_expr = " OR ".join(
        f"entry.{ENTRY_LAYOUT.columns[name][0]} IS NULL" for name in REQUIRED_FIELDS
    )
    return (
        parse_files(repartition_small_input(value_files, "file_id"), ENTRY_LAYOUT)
        .withColumn("records", expr("coalesce(records, array())"))
        .selectExpr(
            "* EXCEPT (json_text, is_readable, records)",
            f"{status_expr} AS file_status",
            "bigint(size(records)) AS entry_count",
            f"bigint(size(filter(records, entry -> {missing_field_expr}))) AS quarantined_count",
            "sha2(json_text, 256) AS digest",
            "IF(is_readable, NULL, json_text) AS json_text",
        )
    )


def compute_file_stats(inspected_files: DataFrame) -> DataFrame:
    """Return the counts from `inspect_files`, with `first_copy_id` linking each duplicate file to its original."""
    originals = (
        inspected_files.groupBy("digest")
        .agg(F.min("file_id").alias("original_id"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    return skew_aware_join(inspected_files, originals, ["digest"]).selectExpr(
        "file_id",
        "file_status",
        "entry_count",
        "quarantined_count",
        "entry_count - quarantined_count AS valid_count",
        "nullif(original_id, file_id) AS first_copy_id",
    )
