"""Maintain the latest value of each observation, handling out-of-order and duplicate entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col

from tallyward.model import OBSERVATION_KEY
from tallyward.operators import quality, versions
from tallyward.operators.bitmap import KeyBitmap
from tallyward.operators.ingest import filter_valid_entries
from tallyward.sources.tables import Tables
from tallyward.stores.batches import UpsertTable
from tallyward.stores.folder import OutputFolder
from tallyward.streaming.job import StreamJob
from tallyward.streaming.replay import replay_entries

_SCHEMA = """
    element_uid STRING, period_code STRING, unit_uid STRING, combo_uid STRING, attribute_uid STRING,
    raw_value STRING, updated_at TIMESTAMP, first_received DATE, last_received DATE, is_new BOOLEAN"""


class LatestValues(StreamJob):
    """Upserts the latest values, comparing each batch only with stored rows whose keys are likely to match.

    Corrections can arrive at any time, so the stored table serves as the state.
    """

    columns = [*OBSERVATION_KEY, "raw_value", "last_updated", "received_on"]

    def __init__(self, output: OutputFolder):
        super().__init__(output)
        self.table = UpsertTable(
            output, "latest_values", _SCHEMA, OBSERVATION_KEY, new_flag="is_new"
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_entries = quality.with_updated_at(filter_valid_entries(batch_df))
        incoming = valid_entries.withColumns(
            dict.fromkeys(["first_received", "last_received"], col("received_on"))
        )
        columns = [name for name in self.table.columns if name != "is_new"]
        candidates = incoming.selectExpr(*columns, "true AS has_arrived")
        if self.table.batches(before=batch_id):
            # Superseded rows are safe to include: their replacements take precedence and cover their date range.
            stored = KeyBitmap(
                incoming.select(OBSERVATION_KEY), batch_df.count()
            ).likely(self.table.candidates(batch_id))
            candidates = candidates.union(stored.selectExpr(*columns, "false"))
        observations = versions.aggregate_by_observation(
            candidates,
            F.max(versions.version()).alias("current"),
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
            bool_or("has_arrived").alias("has_arrived"),
            bool_and("has_arrived").alias("is_new"),
            keys_like=incoming,
        )
        self.table.commit(
            observations.filter("has_arrived").select("*", "current.*"), batch_id
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("batch", "is_new")


def stream_latest_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the entries as a stream and return the latest value of each observation."""
    return replay_entries(
        LatestValues(OutputFolder(spark, output_dir)), Tables(spark, data_dir).entries
    )
