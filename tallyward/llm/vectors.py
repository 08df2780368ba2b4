"""What the vector indexes share: clean input, bounded samples, and searching an index block by block."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import FloatType, IntegralType

QUERIES_PER_TASK = 8192

# Given a group of queries and a block of the index, yields each query's best rows in it and their scores.
BlockSearch = Callable[[pa.Table, pa.Table], Iterable[tuple[np.ndarray, np.ndarray]]]


def is_finite(vector: Column) -> Column:
    """Whether a vector has components, and none of them is null, NaN or infinite."""
    is_number = forall(
        vector, lambda component: F.abs(component.cast("double")) < float("inf")
    )
    return coalesce((size(vector) > 0) & is_number, lit(False))


def usable_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """The `id` and `vector` of the rows that have an id and a finite vector. Floats are stored as floats."""
    rows = rows.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    component = rows.schema["vector"].dataType.elementType
    kind = (
        "long"
        if isinstance(component, IntegralType)
        else "float" if component == FloatType() else "double"
    )
    usable = rows.filter(col("id").isNotNull() & is_finite(col("vector")))
    return usable.withColumn("vector", col("vector").cast(f"array<{kind}>"))


def one_per_id(vectors: DataFrame) -> DataFrame:
    """Of the rows that share an id, the one with the least vector."""
    return vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def sample_of(vectors: DataFrame, count: int, rows: int, seed: int) -> DataFrame:
    """At most `rows` of the `count` vectors, chosen by a hash of their ids."""
    draw = xxhash64("id", lit(seed))
    return (
        vectors.filter(draw / 2.0**64 + 0.5 <= 2 * rows / max(1, count))
        .orderBy(draw)
        .limit(rows)
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows of `width` longs or doubles; missing ones are zeros."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    values = values.astype(
        np.int64 if values.dtype.kind == "i" else np.float64, copy=False
    )
    if (lengths == width).all():
        return values.reshape(len(vectors), width)
    matrix = np.zeros((len(vectors), max(width, lengths.max())), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def best_rows(
    rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The `k` rows of highest score, and their scores. Ties go to the smaller id."""
    best = np.lexsort([~ids[rows], scores])[::-1][:k]
    return rows[best], scores[best]


def every_block(queries: DataFrame, blocks: int) -> DataFrame:
    """Each query once for each block."""
    return queries.withColumn(
        "block", explode(sequence(lit(0).cast("long"), lit(blocks - 1)))
    )


def search_blocks(
    probes: DataFrame,
    entries: DataFrame,
    search: BlockSearch,
    k: int,
    queries: int,
    score_type: str = "double",
    group_size: int | None = None,
) -> DataFrame:
    """Each query's `k` best entries over all the blocks it probes: `query_id`, `rank`, `id` and `score`.

    Both tables have an `id` and a `block`; `queries` is the number of ids in `probes`. A task meets one block
    with about `group_size` queries (by default `QUERIES_PER_TASK`), so it holds a bounded amount whatever the
    sizes of the two tables.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    groups = queries // (group_size or QUERIES_PER_TASK) + 1
    dtype = np.int64 if score_type == "long" else np.float64

    def best_in_block(asked: pa.Table, block: pa.Table) -> pa.Table:
        found = list(search(asked, block)) if len(asked) and len(block) else []
        rows = np.concatenate([np.empty(0, np.int64), *(rows for rows, _ in found)])
        scores = np.concatenate([np.empty(0, dtype), *(scores for _, scores in found)])
        askers = np.repeat(np.arange(len(found)), [len(rows) for rows, _ in found])
        return pa.table(
            {
                "query_id": asked["id"].take(askers),
                "id": block["id"].take(rows),
                "score": scores,
            }
        )

    asked = probes.withColumn("group", pmod(xxhash64("id"), lit(groups))).groupBy(
        "block", "group"
    )
    copies = entries.withColumn(
        "group", explode(sequence(lit(0).cast("long"), lit(groups - 1)))
    )
    tiles = asked.cogroup(copies.groupBy("block", "group"))
    found = tiles.applyInArrow(
        best_in_block, f"query_id long, id long, score {score_type}"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return found.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )
