"""Join and partitioning helpers that keep tasks balanced under data skew."""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

# Input bytes sampled per shuffle partition to detect skewed keys: about a thousand entries.
_SAMPLE_BYTES_PER_PARTITION = 16 * 1024
_MIN_SAMPLE_FRACTION = 1e-4
# Target and maximum on-disk input size per task. Sorting the rows takes roughly twenty times as much memory.
_TASK_BYTES, _MAX_TASK_BYTES = 4 << 20, 24 << 20
# Above this many partitions, Spark also buffers and sorts rows on the map side of a shuffle.
_BYPASS_MERGE_THRESHOLD = 200
_UNKNOWN_BYTES = 1 << 50


def source_bytes(rows: DataFrame) -> int:
    """Return the total stored size of the distinct source tables of `rows`, without triggering a Spark job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = {}
    for index in range(leaves.size()):
        leaf = leaves.apply(index)
        sizes[leaf.semanticHash()] = int(str(leaf.stats().sizeInBytes()))
    return sum(sizes.values())


def is_small(rows: DataFrame) -> bool:
    """Whether the sources of `rows` fit `spark.sql.autoBroadcastJoinThreshold`.

    Spark applies the same limit, but its estimate multiplies at every join, so by itself it would
    shuffle all entries to meet a few kilobytes of self-joined registry.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return source_bytes(rows) <= threshold


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to `df` if it is small enough; otherwise the join shuffles as usual."""
    return broadcast(df) if is_small(df) else df


def repartition_small_input(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a small, highly compressed input so expensive work uses all cores. Large inputs are already split."""
    return (
        rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, key)
        if is_small(rows)
        else rows
    )


def estimate_partition_count(rows: DataFrame) -> int:
    """Estimate how many partitions `rows` needs for each to be sorted in memory, with at least one per core.

    Spark sizes tasks by compressed bytes, which is a poor predictor of memory use for repetitive rows.
    """
    spark = rows.sparkSession
    size_bytes = source_bytes(rows)
    if size_bytes >= _UNKNOWN_BYTES:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_partitions = min(
        math.ceil(size_bytes / _TASK_BYTES), _BYPASS_MERGE_THRESHOLD
    )
    return max(
        spark.sparkContext.defaultParallelism,
        target_partitions,
        math.ceil(size_bytes / _MAX_TASK_BYTES),
    )


def repartition_by_size(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the input size."""
    return (
        rows.repartition(*keys)
        if is_small(rows)
        else rows.repartition(estimate_partition_count(rows), *keys)
    )


def find_skewed_keys(rows: DataFrame, keys: list[str]) -> dict[int, int]:
    """Find the keys that would each fill more than an average shuffle partition.

    Returns a mapping from `xxhash64(keys)` to the number of tasks to split that key across, with fewer
    items than there are shuffle partitions. The estimate comes from a sample; it only affects
    partitioning and never changes results. Small inputs fit in a single task and are not sampled.
    """
    if rows.isStreaming or is_small(rows):
        return {}
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_fraction = (
        num_partitions * _SAMPLE_BYTES_PER_PARTITION / max(1, source_bytes(rows))
    )
    sample = rows.select(*keys).sample(
        min(1.0, max(_MIN_SAMPLE_FRACTION, target_fraction)), seed=0
    )
    key_counts = sample.select(xxhash64(*keys).alias("key")).rollup("key").count()
    top_counts = dict(
        key_counts.orderBy(desc("count"), "key").limit(num_partitions).collect()
    )
    avg_partition_rows = top_counts.pop(None, 0) / num_partitions
    return {
        key: math.ceil(2 * count / avg_partition_rows)
        for key, count in top_counts.items()
        if count > avg_partition_rows
    }


def find_oversized_keys(rows: DataFrame, keys: list[str]) -> dict[int, int]:
    """Return the keys from `find_skewed_keys` that also have too much data to sort in a single task."""
    split_bytes = source_bytes(rows) / (
        2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return {
        key: num_splits
        for key, num_splits in find_skewed_keys(rows, keys).items()
        if num_splits * split_bytes > _MAX_TASK_BYTES
    }


def aggregate_by_key(
    rows: DataFrame,
    keys: list[str],
    aggregate: Callable[[DataFrame], DataFrame],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Apply `aggregate`, a chain of aggregations that each group by a superset of `keys`.

    Usually the rows are repartitioned once, so no step needs its own shuffle. If a key is skewed, each
    step instead aggregates map-side and shuffles by its finer grouping key. Either way `rows` is
    scanned once, apart from key sampling. See `skew_aware_join` for `keys_like`.
    """
    skewed_keys = find_skewed_keys(rows if keys_like is None else keys_like, keys)
    return aggregate(rows if skewed_keys else repartition_by_size(rows, keys))


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table with few rows per key (inner, left, semi or anti).

    A small lookup table is broadcast. Otherwise each skewed key is salted across several tasks, and
    only the lookup rows for that key are replicated. If `rows` is expensive to compute, pass a cheaper
    DataFrame with a similar key distribution as `keys_like` to be sampled instead.
    """
    if is_small(lookup):
        return rows.join(broadcast(lookup), keys, how)
    skewed_keys = find_skewed_keys(rows if keys_like is None else keys_like, keys)
    if not skewed_keys:
        return rows.join(lookup, keys, how)

    salt_counts = rows.sparkSession.createDataFrame(
        pa.table({"_key": list(skewed_keys), "_tasks": list(skewed_keys.values())})
    )
    num_salts = coalesce("_tasks", lit(1))

    def add_salt(df: DataFrame, salt) -> DataFrame:
        with_salt_counts = df.join(
            broadcast(salt_counts), xxhash64(*keys) == col("_key"), "left"
        )
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))

    # Salt by input partition ID: unlike a row hash, it separates exact duplicates, and unlike a random
    # number, it is stable across task retries.
    left = add_salt(rows, spark_partition_id() % num_salts)
    right = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def copartitioned_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], num_partitions: int
) -> DataFrame:
    """Left join rows partitioned by `repartitionById(num_partitions, "_task")`, without reshuffling or sorting them.

    `lookup` must contain each record once per `_task` that needs it, so each task holds only its own partition.
    """
    return rows.join(
        lookup.repartitionById(num_partitions, "_task").hint("shuffle_hash"),
        ["_task", *keys],
        "left",
    )
