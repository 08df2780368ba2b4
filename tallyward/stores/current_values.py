"""Upsert table that stores the current value of each observation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count

from tallyward.functions import periods
from tallyward.model import OBSERVATION_KEY
from tallyward.operators import quality, versions
from tallyward.operators.bitmap import KeyBitmap
from tallyward.operators.ingest import filter_valid_entries
from tallyward.stores.batches import UpsertTable
from tallyward.stores.folder import OutputFolder

_SCHEMA = """
    element_uid STRING, period_code STRING, unit_uid STRING, combo_uid STRING, attribute_uid STRING,
    raw_value STRING, updated_at TIMESTAMP, is_new BOOLEAN, replaced_value STRING, period_start DATE"""


class CurrentValues(UpsertTable):
    """One row per observation, partitioned by month. `is_new` and `replaced_value` describe its latest change."""

    def __init__(self, output: OutputFolder):
        keys = [*OBSERVATION_KEY, "period_start"]
        super().__init__(
            output, "current_values", _SCHEMA, keys, ["period_start"], new_flag="is_new"
        )

    def merge(self, entries: DataFrame, batch_id: int | None = None) -> int:
        """Upsert the valid entries that add an observation or supersede its stored row, and return the batch ID.

        Only the month partitions present in `entries` are read, and no existing file is rewritten.
        """
        if batch_id is None:
            batch_id = max(self.batches(), default=-1) + 1
        incoming_df = quality.with_updated_at(filter_valid_entries(entries))
        self.commit(
            quality.with_period(
                versions.detect_changes(
                    self._rivals(incoming_df, batch_id), incoming_df
                )
            ),
            batch_id,
        )
        return batch_id

    def _rivals(self, incoming_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored rows whose keys may match `incoming_df`.

        Including superseded versions is safe because they still rank below the current version.
        """
        existing_df = self.candidates(before=batch_id)
        if not self.batches(before=batch_id):
            return existing_df
        month = periods.year_month("period_start")
        incoming_months, incoming_count = (
            quality.with_period(incoming_df).agg(collect_set(month), count("*")).first()
        )
        existing_df = existing_df.filter(month.isin(incoming_months) | month.isNull())
        return KeyBitmap(incoming_df.select(OBSERVATION_KEY), incoming_count).likely(
            existing_df
        )
