"""Close each month after its deadline and store late entries separately, so published totals never change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyward.model import ENTRY_COLUMNS, GRACE_DAYS
from tallyward.operators import hierarchy, quality, resolve
from tallyward.operators.ingest import filter_valid_entries
from tallyward.operators.skew import skew_aware_join
from tallyward.runtime.threads import run_concurrently
from tallyward.sources.tables import ENTRY_SCHEMA, Tables
from tallyward.stores.batches import AppendTable, UpsertTable
from tallyward.stores.folder import OutputFolder
from tallyward.streaming.clock import MonthCloseWatermark
from tallyward.streaming.job import StreamJob
from tallyward.streaming.replay import replay_entries

_KEY = ["country_name", "period_start"]
_PUBLISHED_SCHEMA = "country_name STRING, period_start DATE, accepted_rows BIGINT, accepted_volume DOUBLE"
_TOTALS_SCHEMA = """
    country_name STRING, period_start DATE,
    accepted_rows BIGINT, diverted_rows BIGINT, accepted_volume DOUBLE, diverted_volume DOUBLE"""


class PeriodClose(StreamJob):
    """Publishes totals as months close and diverts entries for closed months. Expects `received_on` order."""

    columns = [*ENTRY_COLUMNS, "received_on"]

    def __init__(
        self,
        output: OutputFolder,
        elements: DataFrame,
        units: DataFrame,
        grace_days: int = GRACE_DAYS,
    ):
        super().__init__(output)
        self.elements = elements
        self.countries = hierarchy.get_unit_countries(units)
        self.grace_days = grace_days
        self.clock = MonthCloseWatermark(output, grace_days)
        self.totals = UpsertTable(output, "running_totals", _TOTALS_SCHEMA, _KEY)
        self.published = AppendTable(output, "published_totals", _PUBLISHED_SCHEMA)
        self.diverted = AppendTable(output, "diverted_entries", ENTRY_SCHEMA)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_watermark, watermark = self.clock.advance(batch_df, batch_id)
        was_open = f"period_start >= DATE '{previous_watermark}'"
        flagged_entries = quality.filter_monthly_periods(
            filter_valid_entries(batch_df)
        ).selectExpr(
            "*",
            f"{was_open} AND date_diff(received_on, period_end) <= {self.grace_days} AS is_accepted",
        )
        deltas = (
            skew_aware_join(flagged_entries, self.countries, ["unit_uid"])
            .transform(resolve.with_element, self.elements)
            .transform(quality.with_typed_value)
            .groupBy(*_KEY)
            .agg(
                expr("count_if(is_accepted) AS accepted_rows"),
                expr("count_if(NOT is_accepted) AS diverted_rows"),
                expr(
                    "coalesce(sum(typed_value) FILTER (WHERE is_accepted), 0) AS accepted_volume"
                ),
                expr(
                    "coalesce(sum(typed_value) FILTER (WHERE NOT is_accepted), 0) AS diverted_volume"
                ),
            )
        )
        run_concurrently(
            self.output.spark,
            [
                lambda: self.diverted.commit(
                    flagged_entries.filter("NOT is_accepted"), batch_id
                ),
                lambda: self.totals.commit(
                    self.totals.plus(deltas, before=batch_id), batch_id
                ),
            ],
        )
        self.published.commit(
            self.totals.read().filter(
                f"{was_open} AND period_start < DATE '{watermark}'"
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        is_closed = f"period_start < DATE '{self.clock.open_from()}' AS is_closed"
        return self.totals.read().selectExpr(*self.totals.columns, is_closed)


def stream_period_close(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the entries as a stream, closing each month 60 days after it ends."""
    tables = Tables(spark, data_dir)
    return replay_entries(
        PeriodClose(OutputFolder(spark, output_dir), tables.elements, tables.units),
        tables.entries,
    )
