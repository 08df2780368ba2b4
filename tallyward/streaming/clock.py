"""An event-time watermark based on the latest delivery date seen so far."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.runtime import files
from tallyward.stores.folder import OutputFolder


class MonthCloseWatermark:
    """Tracks the earliest open month. A month closes once a delivery arrives after its deadline.

    Each batch writes a marker file, `<batch_id>_<earliest open month>`, so a retried batch sees the same watermark.
    """

    def __init__(self, output: OutputFolder, grace_days: int):
        self.spark = output.spark
        self.folder = output.path("_clock")
        self.grace = timedelta(days=grace_days)

    def open_from(self, before: int | None = None) -> date:
        """Return the first day of the earliest open month, using only batch IDs below `before` if given."""
        markers = (
            name.split("_") for name in files.list_names(self.spark, self.folder)
        )
        months = (
            date.fromisoformat(month)
            for batch_id, month in markers
            if before is None or int(batch_id) < before
        )
        return max(months, default=date.min)

    def advance(self, batch_df: DataFrame, batch_id: int) -> tuple[date, date]:
        """Advance the watermark using the batch's latest `received_on`, and return its previous and new values."""
        previous = self.open_from(before=batch_id)
        max_received_on = batch_df.agg(F.max("received_on")).first()[0]
        current = (
            max(previous, (max_received_on - self.grace).replace(day=1))
            if max_received_on
            else previous
        )
        files.touch(self.spark, f"{self.folder}/{batch_id}_{current}")
        return previous, current
