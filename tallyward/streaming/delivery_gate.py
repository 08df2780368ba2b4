"""Check data quality per delivery date, so that valid exports do not mask a faulty one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr

from tallyward.model import ENTRY_COLUMNS
from tallyward.operators import resolve
from tallyward.operators.checks import MAX_QUARANTINE_RATE
from tallyward.operators.ingest import is_quarantined
from tallyward.runtime.threads import run_concurrently
from tallyward.sources.tables import ENTRY_SCHEMA, Tables
from tallyward.stores.batches import AppendTable, UpsertTable
from tallyward.stores.folder import OutputFolder
from tallyward.streaming.job import StreamJob
from tallyward.streaming.replay import replay_entries

_SCHEMA = """
    received_on DATE, entry_count BIGINT, quarantined_count BIGINT, unresolved_count BIGINT,
    quarantine_rate DOUBLE, passed BOOLEAN"""


class DeliveryQualityGate(StreamJob):
    """Accumulates counts per delivery date, so a date that spans several batches is evaluated as a whole."""

    columns = [*ENTRY_COLUMNS, "received_on"]

    def __init__(
        self,
        output: OutputFolder,
        elements: DataFrame,
        combos: DataFrame,
        units: DataFrame,
        max_quarantine_rate: float = MAX_QUARANTINE_RATE,
    ):
        super().__init__(output)
        self.units = units
        self.known = {"element": elements, "combo": combos}
        self.max_quarantine_rate = max_quarantine_rate
        self.quarantine = AppendTable(output, "quarantined_entries", ENTRY_SCHEMA)
        self.verdicts = UpsertTable(
            output, "delivery_verdicts", _SCHEMA, ["received_on"]
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        is_unresolved = expr(
            "is_unknown_element OR is_unknown_combo OR is_unknown_unit"
        )
        daily_counts = (
            resolve.flag_unknown_uids(
                resolve.flag_unknown_units(batch_df, self.units), **self.known
            )
            .groupBy("received_on")
            .agg(
                count("*").alias("entry_count"),
                count_if(is_quarantined()).alias("quarantined_count"),
                count_if(~is_quarantined() & is_unresolved).alias("unresolved_count"),
            )
        )
        check_results = (
            self.verdicts.plus(daily_counts, before=batch_id)
            .withColumn("quarantine_rate", expr("quarantined_count / entry_count"))
            .withColumn("passed", col("quarantine_rate") <= self.max_quarantine_rate)
        )
        run_concurrently(
            self.output.spark,
            [
                lambda: self.quarantine.commit(
                    batch_df.filter(is_quarantined()), batch_id
                ),
                lambda: self.verdicts.commit(check_results, batch_id),
            ],
        )

    def result(self) -> DataFrame:
        return self.verdicts.read().drop("batch")


def stream_delivery_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the entries as a stream through the quality gate and return a pass/fail result per delivery date."""
    tables = Tables(spark, data_dir)
    job = DeliveryQualityGate(
        OutputFolder(spark, output_dir), tables.elements, tables.combos, tables.units
    )
    return replay_entries(job, tables.entries)
