"""Sessionize data entry activity: group each account's edits into sessions separated by an inactivity gap.

Time is bucketed into slots the length of that gap. Edits within a slot always share a session, so only an
account's slots need sorting, and their number is bounded by the time range regardless of edit volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lag, unix_micros

from tallyward.functions import text
from tallyward.operators import quality
from tallyward.operators.ingest import filter_valid_entries
from tallyward.operators.skew import skew_aware_join

SESSION_GAP_MINUTES = 30


def edit_activity(
    entries: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Return the first and last edit times and the edit count per account, time slot and unit."""
    slot = expr(f"floor(unix_seconds(updated_at) / {60 * gap_minutes}) AS slot")
    return (
        quality.with_updated_at(filter_valid_entries(entries))
        .groupBy(
            text.normalize_account_name("stored_by").alias("account"), slot, "unit_uid"
        )
        .agg(
            F.min("updated_at").alias("first_edit"),
            F.max("updated_at").alias("last_edit"),
            count("updated_at").alias("edits"),
        )
        .filter("account IS NOT NULL AND edits > 0")
    )


def entry_sessions(
    activity: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Return one row per session from the output of `edit_activity`, or a union of several such outputs."""
    slots = activity.groupBy("account", "slot").agg(
        F.min("first_edit").alias("opened"), F.max("last_edit").alias("closed")
    )
    window = Window.partitionBy("account").orderBy("slot")
    gap_micros = unix_micros("opened") - unix_micros(lag("closed").over(window))
    session_starts = (
        slots.withColumn("continues", gap_micros <= gap_minutes * 60_000_000)
        .withColumn(
            "session_start", F.max(expr("IF(continues, NULL, opened)")).over(window)
        )
        .select("account", "slot", "session_start")
    )
    return (
        skew_aware_join(activity, session_starts, ["account", "slot"], "inner")
        .groupBy("account", "session_start")
        .agg(
            F.max("last_edit").alias("session_end"),
            F.sum("edits").alias("row_count"),
            count_distinct("unit_uid").alias("unit_count"),
        )
    )
