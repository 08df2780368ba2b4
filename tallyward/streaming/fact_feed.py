"""Append newly delivered JSON exports to the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if

from tallyward.model import Lookups
from tallyward.operators import star
from tallyward.operators.ingest import is_quarantined
from tallyward.runtime.scratch import cached
from tallyward.sources.exports import flatten_entries
from tallyward.sources.tables import ENTRY_SCHEMA, Tables
from tallyward.stores.batches import AppendTable
from tallyward.stores.fact import FACT_SCHEMA, PARTITION, from_stored, to_stored
from tallyward.stores.folder import OutputFolder
from tallyward.streaming.job import StreamJob
from tallyward.streaming.replay import replay_exports


class FactIngestion(StreamJob):
    """Parses a stream of export files into fact rows and quarantined entries. Unreadable files are skipped."""

    columns = ["file_id", "file_name", "received_on", "json_text"]

    def __init__(self, output: OutputFolder, lookups: Lookups):
        super().__init__(output)
        self.lookups = lookups
        self.fact = AppendTable(output, "streamed_fact", FACT_SCHEMA, PARTITION)
        self.quarantine = AppendTable(
            output, "quarantined_entries", f"{ENTRY_SCHEMA}, file_name STRING"
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(flatten_entries(batch_df)) as entries:
            self.quarantine.commit(entries.filter(is_quarantined()), batch_id)
            self.fact.commit_as_laid_out(
                to_stored(star.build_fact_by_month(entries, self.lookups)), batch_id
            )

    def result(self) -> DataFrame:
        """Return the row count, distinct unit count, late row count and volume of each fact table partition."""
        return (
            from_stored(self.fact.read())
            .groupBy(*PARTITION)
            .agg(
                count("*").alias("row_count"),
                count_distinct("unit_uid").alias("unit_count"),
                count_if("is_late_reported").alias("late_rows"),
                F.sum("typed_value").alias("volume"),
            )
        )


def stream_files_to_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the archived value exports as files in a watched folder, and append them to the fact table."""
    tables = Tables(spark, data_dir)
    return replay_exports(
        FactIngestion(OutputFolder(spark, output_dir), tables.lookups),
        tables.value_files,
    )
