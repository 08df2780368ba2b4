"""Parquet datasets written in numbered batches with exactly-once semantics.

Each batch is written to its own folder, `batch=<number>`, and becomes visible once the marker `_committed/<number>`
exists. As a result, an interrupted write never corrupts committed data, commits are idempotent, and a replayed batch
sees the same prior state as its first attempt.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead, lit, struct, xxhash64
from pyspark.sql.types import StructType

from tallyward.operators.bitmap import KeyBitmap
from tallyward.operators.skew import is_small, repartition_by_size
from tallyward.runtime import files
from tallyward.runtime.settings import (
    COMPRESSION,
    batched_listing,
    concurrent_output_writers,
)
from tallyward.stores.folder import OutputFolder


class AppendTable:
    """An append-only table of committed batches. Reads add a `batch` column."""

    def __init__(
        self,
        output: OutputFolder,
        name: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = output.spark
        self.path = output.path(name)
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.partition_by = list(partition_by)

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order, optionally only those less than `before`."""
        batch_ids = sorted(
            map(int, files.list_names(self.spark, f"{self.path}/_committed"))
        )
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def commit(self, df: DataFrame, batch_id: int) -> None:
        """Write `df` as the given batch. Does nothing if the batch is already committed."""
        df = df.selectExpr(*self.columns)
        self.commit_as_laid_out(
            df.hint("rebalance", *self.partition_by) if self.partition_by else df,
            batch_id,
        )

    def commit_as_laid_out(self, df: DataFrame, batch_id: int) -> None:
        """Like `commit`, but without a shuffle. Use when each task writes to only a few output partitions."""
        marker_path = f"{self.path}/_committed/{batch_id}"
        if files.exists(self.spark, marker_path):
            return
        writer = df.selectExpr(*self.columns).write.option(
            "partitionOverwriteMode", "static"
        )
        with concurrent_output_writers(self.spark):
            writer.parquet(
                f"{self.path}/batch={batch_id}",
                "overwrite",
                self.partition_by,
                COMPRESSION,
            )
        files.touch(self.spark, marker_path)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the rows written by the given batches."""
        reader = self.spark.read.schema(f"{self.schema}, batch BIGINT")
        if not batch_ids:
            return reader.parquet().filter("false")
        with batched_listing(self.spark):
            df = reader.option("basePath", self.path).parquet(
                *(f"{self.path}/batch={batch_id}" for batch_id in batch_ids)
            )
        return df.selectExpr(*self.columns, "batch")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch `before`."""
        return self.read_batches(self.batches(before))


class UpsertTable(AppendTable):
    """A merge-on-read table: each batch stores only changed rows, and reads return the latest row per key.

    A full snapshot is written every `snapshot_every` batches, so that reads can skip earlier batches.
    Partition columns must be a subset of the keys. `new_flag` optionally names a column that is true only when a key
    is first inserted, which lets reads limit the shuffle to roughly the keys that were updated.
    """

    def __init__(
        self,
        output: OutputFolder,
        name: str,
        schema: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        snapshot_every: int = 32,
        new_flag: str | None = None,
    ):
        super().__init__(output, name, schema, partition_by)
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self.new_flag = new_flag
        self._snapshots = AppendTable(
            output, f"{name}_snapshots", f"{schema}, changed_in BIGINT", partition_by
        )

    def commit(self, df: DataFrame, batch_id: int) -> None:
        super().commit(df, batch_id)
        _, delta_batch_ids = self._parts(before=batch_id + 1)
        if len(delta_batch_ids) >= self.snapshot_every:
            self._snapshots.commit(
                self.read(before=batch_id + 1).withColumnRenamed("batch", "changed_in"),
                batch_id,
            )

    def read(
        self, before: int | None = None, where: Column | str = "true"
    ) -> DataFrame:
        """Return the latest row for each key.

        `where` is applied before deduplication, so once it matches a version of a key it must match all later versions.
        """
        df = self.candidates(before).filter(where)
        if sum(map(len, self._parts(before))) <= 1:
            return df
        if not self.new_flag or is_small(df):
            return self._latest(df)
        updated_keys = df.filter(f"{self.new_flag} IS NOT TRUE").select(self.keys)
        updated_key_bitmap = KeyBitmap(updated_keys, updated_keys.count())
        return updated_key_bitmap.ruled_out(df).union(
            self._latest(updated_key_bitmap.likely(df))
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(xxhash64(*self.keys), *self.keys).orderBy(
            "batch"
        )
        with_next_batch_df = repartition_by_size(df, self.keys).withColumn(
            "_next", lead("batch").over(key_window)
        )
        return with_next_batch_df.filter("_next IS NULL").drop("_next")

    def candidates(self, before: int | None = None) -> DataFrame:
        """Return the rows that `read` deduplicates, including superseded versions. Requires no shuffle."""
        snapshot_ids, delta_batch_ids = self._parts(before)
        changes = self.read_batches(delta_batch_ids)
        return (
            changes.union(self._snapshots.read_batches(snapshot_ids).drop("batch"))
            if snapshot_ids
            else changes
        )

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the IDs of the latest snapshot, if any, and of the batches committed after it."""
        snapshot_ids = self._snapshots.batches(before)[-1:]
        return snapshot_ids, [
            batch_id
            for batch_id in self.batches(before)
            if batch_id > max(snapshot_ids, default=-1)
        ]

    def plus(self, increments: DataFrame, before: int) -> DataFrame:
        """Add the non-key columns of `increments` to the stored values, and return the totals for those keys only."""
        measure_columns = [name for name in increments.columns if name not in self.keys]
        existing_df = self.read(before).selectExpr(
            *increments.columns, "false AS _is_touched"
        )
        return (
            existing_df.union(increments.selectExpr("*", "true"))
            .groupBy(*self.keys)
            .agg(
                expr("bool_or(_is_touched) AS _is_touched"),
                *(expr(f"sum({name}) AS {name}") for name in measure_columns),
            )
            .filter("_is_touched")
            .drop("_is_touched")
        )

    def superseding(
        self, old_df: DataFrame, new_df: DataFrame, flag_column: str
    ) -> DataFrame:
        """Return the changes that replace `old_df` with `new_df`.

        Keys found only in `old_df` are soft-deleted by setting `flag_column` to false.
        """
        value_columns = [
            name for name in self.columns if name not in (*self.keys, flag_column)
        ]
        combined_df = new_df.selectExpr(*self.columns).union(
            old_df.withColumn(flag_column, lit(False)).selectExpr(*self.columns)
        )
        return (
            combined_df.groupBy(*self.keys)
            .agg(F.max(struct(flag_column, *value_columns)).alias("row"))
            .select(*self.keys, "row.*")
        )
