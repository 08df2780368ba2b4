"""Base classes and file sources for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyward.runtime.scratch import cached
from tallyward.runtime.settings import batched_listing, preferring
from tallyward.sources.export_folder import describe_files
from tallyward.sources.tables import ENTRY_SCHEMA
from tallyward.stores.batches import UpsertTable
from tallyward.stores.folder import OutputFolder

# By default, file sources skip files modified over a week before the newest one. Accept exports of any age.
_SOURCE_OPTIONS = {"maxFileAge": "36500d"}
# These jobs accept arbitrarily late entries, so their state is unbounded and must be kept on disk.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def watch_entries(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return a stream of entries from the Parquet files arriving in a folder."""
    return (
        spark.readStream.schema(ENTRY_SCHEMA)
        .options(**_SOURCE_OPTIONS | options)
        .parquet(folder)
    )


def read_export_stream(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return a stream of the JSON exports arriving in a folder, one row per file. Files must appear atomically."""
    return describe_files(
        spark.readStream.options(**_SOURCE_OPTIONS | options).text(
            folder, wholetext=True
        )
    )


def watch_export_lines(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Like `read_export_stream`, but for JSON Lines files with one export per line. Suits large numbers of exports."""
    return describe_files(
        spark.readStream.options(**_SOURCE_OPTIONS | options).text(folder)
    )


class StreamJob(ABC):
    """Base class for jobs that apply each micro-batch exactly once to tables in an output folder.

    The checkpoint is stored in the same folder, so a restarted job resumes where it stopped.
    Each job needs its own folder.
    """

    #: The input columns that the job reads.
    columns: list[str]
    output_mode = "append"

    def __init__(self, output: OutputFolder):
        self.output = output

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply streaming transformations before micro-batches are passed to `update`."""
        return stream

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. Must be idempotent, as Spark may retry the latest batch after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the stored tables."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the job with the given trigger, such as `processingTime="5 minutes"`."""
        writer = (
            self.prepare(stream.select(*self.columns))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.output.path("_checkpoint"))
            .foreachBatch(self.update)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last checkpoint, then stop."""
        with batched_listing(stream.sparkSession):
            self.start(stream, availableNow=True).awaitTermination()


class AggregationJob(StreamJob):
    """Base class for jobs that run a stateful aggregation in `prepare` and upsert changed groups into `table`."""

    output_mode = "update"
    table: UpsertTable

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        with preferring(stream.sparkSession, _ROCKSDB_STATE_SETTINGS):
            return super().start(stream, **trigger)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as updated_groups:
            # Force full evaluation: state only advances once the whole batch is read, which a retry would skip.
            updated_groups.count()
            self.table.commit(updated_groups, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().drop("batch")
