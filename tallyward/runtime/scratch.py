"""Scratch space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyward.runtime import files
from tallyward.runtime.settings import (
    COMPRESSION,
    PLAIN_TIMESTAMP_ENCODING_OPTIONS,
    concurrent_output_writers,
)

_app_scratch_folders: dict[str, str] = {}


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyward-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that every executor can access and that is cleaned up when the application exits."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    if checkpoint_dir not in _app_scratch_folders:
        _app_scratch_folders[checkpoint_dir] = files.make_temporary_folder(
            spark, checkpoint_dir
        )
    return f"{_app_scratch_folders[checkpoint_dir]}/{prefix}-{uuid4().hex[:12]}"


def stage(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize `rows` to a temporary Parquet table and read it back.

    This truncates the lineage in a way that survives executor loss. Downstream steps also get column pruning
    and accurate size statistics for broadcast join decisions.
    """
    path = scratch_path(rows.sparkSession, "stage")
    # Hold the config override so that another thread cannot unset it between planning and executing a partitioned write.
    with (
        concurrent_output_writers(rows.sparkSession) if partition_by else nullcontext()
    ):
        rows.write.partitionBy(*partition_by).options(
            **PLAIN_TIMESTAMP_ENCODING_OPTIONS
        ).parquet(path, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lost partitions are recomputed from the lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
