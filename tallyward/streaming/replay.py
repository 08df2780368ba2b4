"""Backfill a streaming job from stored tables, one delivery (batch of input files) at a time in `received_on` order.

The job is stopped after each delivery and resumed for the next, as it would be under a scheduler. A later replay
into the same output folder is incremental: it delivers every row not yet delivered, regardless of its date.

The inbox has one `replay=<n>/delivery=<k>` partition per delivery, all written in a single pass over the input.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    isnull,
    pmod,
    shiftright,
    unix_date,
    when,
    xxhash64,
)

from tallyward.operators.skew import source_bytes, repartition_small_input
from tallyward.runtime import files
from tallyward.runtime.settings import concurrent_output_writers
from tallyward.stores.batches import AppendTable
from tallyward.stores.export_files import write_export_lines
from tallyward.streaming.job import StreamJob, watch_entries, watch_export_lines

MIN_DELIVERIES = 3
MAX_DELIVERY_BYTES = 1 << 30
_MIN_FILE_ROWS = 40_000
# Target archived bytes per export file. A compressed file is not splittable, so a single task reads it.
_EXPORT_FILE_BYTES = 1 << 20


def replay_entries(
    job: StreamJob, entries_df: DataFrame, max_bytes: int = MAX_DELIVERY_BYTES
) -> DataFrame:
    """Replay entries into a job as Parquet files, about `max_bytes` of input at a time, and return its result.

    Entries have no ID, so new rows are the multiset difference between the input and earlier deliveries.
    """
    df = entries_df.select(*dict.fromkeys([*job.columns, "received_on"]))
    delivery_log = AppendTable(
        job.output,
        "delivered_days",
        "received_on DATE, rows BIGINT, checksum DECIMAL(38, 0)",
    )
    avg_row_bytes = source_bytes(df) / max(1, df.count())
    if replay_ids := delivery_log.batches():
        changed_days_df = _compute_daily_checksums(df).exceptAll(
            delivery_log.read().groupBy("received_on").sum("rows", "checksum")
        )
        is_changed_day = col("received_on").isin(
            changed_days_df.agg(collect_list("received_on")).first()[0]
        )
        inbox_reader = job.output.spark.read.schema(df.schema).option(
            "recursiveFileLookup", True
        )
        delivered_df = inbox_reader.parquet(
            *(_replay_inbox_path(job, replay_id) for replay_id in replay_ids)
        )
        df = df.filter(is_changed_day).exceptAll(delivered_df.filter(is_changed_day))

    deliveries_df, rows_per_delivery = _with_delivery(
        df, max_bytes / max(1, avg_row_bytes)
    )
    if rows_per_delivery:
        # Entries are usually stored in arrival order, so a delivery could otherwise have too few files to use all cores.
        rows_per_file = max(
            _MIN_FILE_ROWS,
            rows_per_delivery // job.output.spark.sparkContext.defaultParallelism,
        )
        writer = deliveries_df.write.options(
            maxRecordsPerFile=rows_per_file, partitionOverwriteMode="static"
        )
        with concurrent_output_writers(job.output.spark):
            writer.parquet(
                _replay_inbox_path(job, len(replay_ids)), "overwrite", "delivery"
            )
        delivery_log.commit(_compute_daily_checksums(df), len(replay_ids))
    return _process_pending_deliveries(job, delivery_log.batches(), watch_entries)


def replay_exports(
    job: StreamJob, value_files_df: DataFrame, max_bytes: int = MAX_DELIVERY_BYTES
) -> DataFrame:
    """Replay archived exports into a job as JSON Lines files, once per `file_id`, and return its result.

    Exports are compacted into larger files, because creating, listing and tracking a small file costs far more
    than parsing it.
    """
    delivery_log = AppendTable(job.output, "delivered_files", "file_id BIGINT")
    replay_id = len(delivery_log.batches())
    avg_row_bytes = source_bytes(value_files_df) / max(1, value_files_df.count())
    new_files_df = value_files_df.join(delivery_log.read(), "file_id", "anti")
    deliveries_df, rows_per_delivery = _with_delivery(
        new_files_df, max_bytes / max(1, avg_row_bytes)
    )
    if rows_per_delivery:
        exports_per_file = max(1, int(_EXPORT_FILE_BYTES / max(1, avg_row_bytes)))
        write_export_lines(
            repartition_small_input(deliveries_df, "file_id"),
            _replay_inbox_path(job, replay_id),
            exports_per_file,
            ["delivery"],
        )
        delivery_log.commit(new_files_df, replay_id)
    return _process_pending_deliveries(job, delivery_log.batches(), watch_export_lines)


def _replay_inbox_path(job: StreamJob, replay_id: int) -> str:
    return job.output.path(f"inbox/replay={replay_id}")


def _compute_daily_checksums(df: DataFrame) -> DataFrame:
    """Return the row count and the sum of row hashes for each day."""
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    high_sum, low_sum = (
        F.sum(bits).cast("decimal(19, 0)")
        for bits in (shiftright(row_hash, 40), row_hash % (1 << 24))
    )
    checksum = (high_sum * (1 << 40) + low_sum).cast("decimal(38, 0)")
    return df.groupBy("received_on").agg(
        F.count("*").alias("rows"), checksum.alias("checksum")
    )


def _with_delivery(df: DataFrame, max_rows: float) -> tuple[DataFrame, int]:
    """Return `df` with a `delivery` column, and the average row count per delivery.

    Small days are combined into one delivery; a large day is split across several.
    """
    daily_counts = sorted(df.groupBy(unix_date("received_on")).count().collect())
    total_rows = sum(count for _, count in daily_counts)
    row_limit = max(1, int(max_rows))
    plan = []
    delivery_id = 0
    current_rows = 0
    for day, count in daily_counts:
        if current_rows and (
            current_rows + count > row_limit
            or current_rows >= total_rows / MIN_DELIVERIES
        ):
            delivery_id, current_rows = delivery_id + 1, 0
        num_parts = (count - 1) // row_limit + 1
        plan.append({"_day": day, "_first": delivery_id, "_parts": num_parts})
        delivery_id = delivery_id + num_parts - 1
        current_rows = current_rows + count
    if not plan:
        return df, 0
    # The plan has only one row per day, so it is small enough to broadcast.
    plan_df = broadcast(df.sparkSession.createDataFrame(pa.Table.from_pylist(plan)))
    part_index = when(
        col("_parts") > 1, pmod(xxhash64(*df.columns), "_parts")
    ).otherwise(0)
    joined_df = df.join(plan_df, unix_date("received_on") == col("_day"))
    return joined_df.select(
        *df.columns, (col("_first") + part_index).alias("delivery")
    ), total_rows // (delivery_id + 1)


def _process_pending_deliveries(
    job: StreamJob,
    replay_ids: list[int],
    read_stream: Callable[[SparkSession, str], DataFrame],
) -> DataFrame:
    """Run the job once for each delivery that has no completion marker."""
    spark = job.output.spark
    marker_dir = job.output.path("inbox/_finished")
    completed = set(files.list_names(spark, marker_dir))
    for replay_id in replay_ids:
        names = files.list_names(spark, _replay_inbox_path(job, replay_id))
        for delivery_id in sorted(
            int(name.removeprefix("delivery="))
            for name in names
            if name.startswith("delivery=")
        ):
            if f"{replay_id}-{delivery_id}" not in completed:
                # Use a glob pattern so that the directory need not contain the files of the job's earlier batches.
                job.catch_up(
                    read_stream(
                        spark,
                        f"{_replay_inbox_path(job, replay_id)}/{{delivery={delivery_id}}}",
                    )
                )
                files.touch(spark, f"{marker_dir}/{replay_id}-{delivery_id}")
    return job.result()
