"""Storage for the unit history, a type 2 slowly changing dimension (SCD)."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, lit, sort_array

from tallyward.operators import snapshots
from tallyward.runtime.scratch import stage
from tallyward.sources.exports import UNIT_LAYOUT, flatten_records
from tallyward.stores.batches import AppendTable, UpsertTable
from tallyward.stores.folder import OutputFolder

_SCHEMA = """
    unit_uid STRING, valid_from DATE, valid_to DATE, is_current BOOLEAN,
    unit_name STRING, unit_level INT, unit_path STRING, parent_uid STRING, stands BOOLEAN"""


class UnitHistory:
    """Stores all unit versions, along with the file count and checksum of each merged snapshot."""

    def __init__(self, output: OutputFolder):
        self._versions = UpsertTable(
            output, "org_unit_history", _SCHEMA, ["unit_uid", "valid_from"]
        )
        self._merged = AppendTable(
            output,
            "merged_snapshots",
            "snapshot_date DATE, files BIGINT, checksum BIGINT",
        )

    def read(self) -> DataFrame:
        return self._versions.read().filter("stands").drop("stands", "batch")

    def merge(self, org_unit_files: DataFrame) -> None:
        """Synchronize the history with the full archive of registry snapshots.

        Only the earliest new or changed snapshot and those after it are parsed. A late-arriving page or a
        backdated snapshot therefore produces the same history as a full rebuild.
        """
        manifest = org_unit_files.groupBy("snapshot_date")
        manifest = stage(
            manifest.agg(
                count("*").alias("files"),
                expr("bit_xor(xxhash64(file_id, json_text)) checksum"),
            )
        )
        start_date = self._first_change(manifest)
        if start_date is None:
            return
        records = stage(
            flatten_records(
                org_unit_files.filter(f"snapshot_date >= DATE '{start_date}'"),
                UNIT_LAYOUT,
            )
        )
        snapshot_dates = records.agg(sort_array(collect_set("snapshot_date"))).first()[
            0
        ]
        if self._versions.batches():
            self._commit(self._undone_from(start_date))
        elif len(snapshot_dates) > 1:
            self._add(
                snapshots.unit_history(
                    records.filter(col("snapshot_date") < snapshot_dates[-1])
                )
            )
            snapshot_dates = snapshot_dates[-1:]
        for snapshot_date in snapshot_dates:
            self._add(snapshots.history_changes(self.read(), records, snapshot_date))
        for last_batch_id in self._versions.batches()[-1:]:
            self._merged.commit(manifest, last_batch_id)

    def _first_change(self, manifest: DataFrame) -> date | None:
        """Return the earliest snapshot date whose files changed since the last merge, or None.

        After an interrupted merge, all snapshots are treated as changed.
        """
        last_batch_ids = self._versions.batches()[-1:]
        if last_batch_ids != self._merged.batches()[-1:]:
            return date.min
        combined = manifest.union(
            self._merged.read_batches(last_batch_ids).drop("batch")
        )
        return (
            combined.groupBy(manifest.columns)
            .count()
            .filter("count = 1")
            .agg(F.min("snapshot_date"))
            .first()[0]
        )

    def _undone_from(self, start_date: date) -> DataFrame:
        """Build a rollback: soft-delete versions opened on or after `start_date` and reopen those closed since."""
        affected_versions = self.read().filter(
            f"coalesce(valid_to, valid_from) >= DATE '{start_date}'"
        )
        reopen_columns = {"valid_to": lit(None).cast("date"), "is_current": lit(True)}
        return affected_versions.withColumns(
            {**reopen_columns, "stands": expr(f"valid_from < DATE '{start_date}'")}
        )

    def _add(self, versions: DataFrame) -> None:
        self._commit(versions.withColumn("stands", lit(True)))

    def _commit(self, changes: DataFrame) -> None:
        self._versions.commit(changes, max(self._versions.batches(), default=-1) + 1)
