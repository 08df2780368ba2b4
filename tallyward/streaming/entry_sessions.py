"""Incrementally sessionize each account's edits, handling late entries that merge two sessions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    exists,
    explode,
    expr,
    floor,
    lit,
    sequence,
    unix_seconds,
)

from tallyward.model import REQUIRED_FIELDS
from tallyward.operators import sessions
from tallyward.operators.skew import broadcast_if_small, skew_aware_join
from tallyward.runtime.scratch import cached
from tallyward.sources.tables import Tables
from tallyward.stores.batches import AppendTable, UpsertTable
from tallyward.stores.folder import OutputFolder
from tallyward.streaming.job import StreamJob
from tallyward.streaming.replay import replay_entries

_ACTIVITY_SCHEMA = """
    account STRING, slot BIGINT, unit_uid STRING, first_edit TIMESTAMP, last_edit TIMESTAMP, edits BIGINT,
    stretch BIGINT"""
_SESSION_SCHEMA = """
    account STRING, session_start TIMESTAMP, session_end TIMESTAMP,
    row_count BIGINT, unit_count BIGINT, is_current BOOLEAN"""
# Activity is partitioned into buckets of this many time slots: 90 days at the default session gap.
_SLOTS_PER_BUCKET = 4320


class EntrySessions(StreamJob):
    """Appends aggregated edit activity and rebuilds only the sessions a batch affects, from their stored activity."""

    columns = [*REQUIRED_FIELDS, "stored_by", "last_updated"]

    def __init__(
        self, output: OutputFolder, gap_minutes: int = sessions.SESSION_GAP_MINUTES
    ):
        super().__init__(output)
        self.pause_minutes = gap_minutes
        self.activity = AppendTable(
            output, "edit_activity", _ACTIVITY_SCHEMA, ["stretch"]
        )
        self.sessions = UpsertTable(
            output, "entry_sessions", _SESSION_SCHEMA, ["account", "session_start"]
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        edits = sessions.edit_activity(batch_df, self.pause_minutes)
        self.activity.commit(
            edits.withColumn("stretch", _time_bucket(col("slot"))), batch_id
        )
        new_slots = self.activity.read_batches([batch_id]).select("account", "slot")
        affected_slots = new_slots.withColumn(
            "slot", expr("explode(sequence(slot - 1, slot + 1))")
        ).distinct()
        with cached(self._sessions_in(affected_slots, batch_id)) as outdated:
            slots = new_slots.union(
                outdated.select("account", explode(sequence(*self._end_slots())))
            ).distinct()
            activity = self.activity.read().filter(
                col("stretch").isin(_collect_time_buckets(slots))
            )
            rebuilt = sessions.entry_sessions(
                skew_aware_join(activity, slots, ["account", "slot"], "semi"),
                self.pause_minutes,
            )
            changes = self.sessions.superseding(
                outdated, rebuilt.withColumn("is_current", lit(True)), "is_current"
            )
            self.sessions.commit(changes, batch_id)

    def _end_slots(self) -> list[Column]:
        """Return expressions for a session's first and last slot.

        Every slot in that range contains edits from this session and from no other session of the account.
        """
        return [
            floor(unix_seconds(name) / (60 * self.pause_minutes))
            for name in ("session_start", "session_end")
        ]

    def _sessions_in(self, slots: DataFrame, batch_id: int) -> DataFrame:
        """Return the sessions that were current before `batch_id` and overlap any given (account, slot) pair."""
        start, end = self._end_slots()
        buckets = lit(_collect_time_buckets(slots)).cast("array<long>")
        overlaps_bucket = exists(
            buckets,
            lambda bucket: bucket.between(_time_bucket(start), _time_bucket(end)),
        )
        candidate_sessions = self.sessions.read(
            before=batch_id, where=overlaps_bucket
        ).filter("is_current")
        session_slots = candidate_sessions.withColumn(
            "slot", explode(sequence(start, end))
        )
        return (
            session_slots.join(broadcast_if_small(slots), ["account", "slot"], "semi")
            .drop("slot")
            .distinct()
        )

    def result(self) -> DataFrame:
        return self.sessions.read().filter("is_current").drop("is_current", "batch")


def _time_bucket(slot: Column) -> Column:
    return floor(slot / _SLOTS_PER_BUCKET)


def _collect_time_buckets(slots: DataFrame) -> list[int]:
    """Collect the distinct time buckets to the driver. The result size is bounded by the date range."""
    return slots.agg(collect_set(_time_bucket(col("slot")))).first()[0]


def stream_entry_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the entries as a stream, grouping each account's edits into sessions."""
    return replay_entries(
        EntrySessions(OutputFolder(spark, output_dir)), Tables(spark, data_dir).entries
    )
