"""Raise an alert when an active facility's monthly report has not arrived by its deadline."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, expr, last_day

from tallyward.model import GRACE_DAYS, REQUIRED_FIELDS
from tallyward.operators import hierarchy, quality
from tallyward.operators.ingest import filter_valid_entries
from tallyward.operators.skew import broadcast_if_small
from tallyward.sources.tables import Tables
from tallyward.stores.batches import AppendTable, UpsertTable
from tallyward.stores.folder import OutputFolder
from tallyward.streaming.clock import MonthCloseWatermark
from tallyward.streaming.job import StreamJob
from tallyward.streaming.replay import replay_entries

_KEY = ["unit_uid", "period_start"]
_ARRIVAL_SCHEMA = "unit_uid STRING, period_start DATE, arrived_on DATE"
_ALERT_SCHEMA = "unit_uid STRING, period_start DATE, deadline DATE, arrived_on DATE"


class OverdueReports(StreamJob):
    """Tracks overdue reports. Expects entries in `received_on` order.

    Entries from any unit advance the watermark, so units that stop reporting still trigger alerts.
    """

    columns = [*REQUIRED_FIELDS, "received_on"]

    def __init__(
        self, output: OutputFolder, units: DataFrame, grace_days: int = GRACE_DAYS
    ):
        super().__init__(output)
        self.facilities = broadcast_if_small(
            hierarchy.facilities(units).select("unit_uid").distinct()
        )
        self.grace_days = grace_days
        self.clock = MonthCloseWatermark(output, grace_days)
        self.arrivals = AppendTable(output, "report_arrivals", _ARRIVAL_SCHEMA)
        self.alerts = UpsertTable(output, "overdue_reports", _ALERT_SCHEMA, _KEY)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_watermark, watermark = self.clock.advance(batch_df, batch_id)
        reports = (
            quality.filter_monthly_periods(filter_valid_entries(batch_df))
            .groupBy(*_KEY)
            .agg(F.min("received_on").alias("arrived_on"))
        )
        self.arrivals.commit(reports.join(self.facilities, "unit_uid"), batch_id)

        open_alerts = (
            self.alerts.read(before=batch_id)
            .filter("arrived_on IS NULL")
            .select(*_KEY, "deadline")
        )
        alert_updates = open_alerts.join(
            self.arrivals.read_batches([batch_id]).drop("batch"), _KEY
        )
        if previous_watermark < watermark:
            alert_updates = alert_updates.unionByName(
                self._missed(previous_watermark, watermark)
            )
        self.alerts.commit(alert_updates, batch_id)

    def _missed(self, start: date, end: date) -> DataFrame:
        """Return overdue alerts for the months from `start` (inclusive) to `end` (exclusive)."""
        arrivals = self.arrivals.read()
        # A report marks its unit as active for every later month whose deadline had not passed when it arrived.
        active_from = f"greatest(add_months(period_start, 1), trunc(date_sub(arrived_on, {self.grace_days}), 'MONTH'))"
        expected_reports = (
            arrivals.groupBy("unit_uid")
            .agg(expr(f"greatest(min({active_from}), DATE '{start}') AS first_due"))
            .filter(f"first_due < DATE '{end}'")
            .selectExpr(
                "*",
                f"explode(sequence(1, int(months_between(DATE '{end}', first_due)))) AS months_ago",
            )
            .selectExpr(
                "unit_uid", f"add_months(DATE '{end}', -months_ago) AS period_start"
            )
        )
        first_arrivals = (
            arrivals.filter(f"period_start >= DATE '{start}'")
            .groupBy(*_KEY)
            .agg(F.min("arrived_on").alias("arrived_on"))
        )
        return (
            expected_reports.join(first_arrivals, _KEY, "left")
            .withColumn("deadline", date_add(last_day("period_start"), self.grace_days))
            .filter("arrived_on IS NULL OR arrived_on > deadline")
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("batch")


def stream_overdue_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the entries as a stream, alerting on reports still missing 60 days after month end."""
    tables = Tables(spark, data_dir)
    return replay_entries(
        OverdueReports(OutputFolder(spark, output_dir), tables.units), tables.entries
    )
