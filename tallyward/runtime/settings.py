"""Temporary Spark config overrides scoped to a single job step."""

from collections import Counter
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Codec for Parquet output. It compresses the audit timestamps much better than Snappy.
COMPRESSION = "zstd"
# Audit timestamps have high cardinality, so dictionary encoding only adds an index to every row.
PLAIN_TIMESTAMP_ENCODING_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "false"
    for name in ("created", "last_updated", "updated_at")
}

_lock = Lock()
_override_ref_counts: Counter[tuple[str, str]] = Counter()


@contextmanager
def preferring(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply `settings` for the duration of a `with` block, skipping any that the user has set explicitly.

    Overrides are reference-counted across threads, so a setting is unset only when the last block using it exits.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _lock:
        override_keys = [
            key
            for key in settings
            if _override_ref_counts[session_id, key]
            or spark.conf.get(key, None) is None
        ]
        for key in override_keys:
            spark.conf.set(key, settings[key])
            _override_ref_counts[session_id, key] += 1
    try:
        yield
    finally:
        with _lock:
            for key in override_keys:
                _override_ref_counts[session_id, key] -= 1
                if not _override_ref_counts[session_id, key]:
                    del _override_ref_counts[session_id, key]
                    spark.conf.unset(key)


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit parallel file listing to one task per core. Spark's default of one task per path is far more expensive."""
    num_cores = spark.sparkContext.defaultParallelism
    return preferring(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_cores)},
    )


def concurrent_output_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent file writers in partitioned writes to avoid the default per-task sort by partition columns."""
    return preferring(spark, {"spark.sql.maxConcurrentOutputFileWriters": "32"})
