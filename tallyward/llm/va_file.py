"""Exact top-k search by inner product, with a vector-approximation file.

Every component is quantised to one of a few cells. Scanning the cells gives bounds on each distance, which here
is the negated inner product. Exact vectors are then read in the order of their lower bounds, until the next
bound exceeds the k-th distance found. See Weber, Schek and Blott, "A Quantitative Analysis and Performance Study
for Similarity-Search Methods in High-Dimensional Spaces" (1998).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, posexplode, xxhash64

from tallyward.llm.batches import from_binary, to_binary
from tallyward.llm.vectors import (
    as_matrix,
    best_rows,
    every_block,
    one_per_id,
    sample_of,
    search_blocks,
    usable_vectors,
)
from tallyward.runtime.scratch import stage

# Every block meets every group of queries, so the larger both are, the fewer copies of them are shuffled.
_COMPONENTS_PER_TILE = 1 << 21
_MIN_BLOCK_ROWS = 4096
_BOUNDS_PER_SCAN = 1 << 20
_ROWS_PER_READ = 16
_LONG = np.iinfo(np.int64)


@dataclass(frozen=True)
class ApproximationFile:
    """The `block`, `id`, `cells` and exact `vector` of every row, and the cell boundaries of each component."""

    entries: DataFrame
    marks: np.ndarray
    blocks: int


def build_approximation_file(
    rows: DataFrame,
    bits: int = 6,
    sample_rows: int = 10_000,
    block_rows: int | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> ApproximationFile:
    """Quantise every vector to `bits` bits a component.

    Inner cell boundaries are quantiles of at most `sample_rows` vectors; the outer ones are the extremes of
    all. A block has about `block_rows` rows: by default 16 MB of vectors, or less if cores would be left without
    one. The sample and the blocks affect the speed of a search, never its result.

    Rows without an id and vectors that are null, empty or hold a null or non-finite component take no part. Of
    rows that share an id, the least vector counts. Short vectors are padded with zeros, and other columns ignored.
    """
    if not 1 <= bits <= 8:
        raise ValueError("bits must be from 1 to 8.")
    vectors = stage(one_per_id(usable_vectors(rows, id_column, vector_column)))
    components = vectors.select(posexplode(col("vector").cast("array<double>")))
    extremes = np.array(
        sorted(components.groupBy("pos").agg(F.min("col"), F.max("col")).collect())
    ).reshape(-1, 3)
    count, width = vectors.count(), len(extremes)
    sample = as_matrix(
        sample_of(vectors, count, sample_rows, seed=0).toArrow()["vector"], width
    )
    marks = np.quantile(
        np.vstack([sample, np.zeros(width)]), np.linspace(0, 1, 2**bits + 1), axis=0
    ).T
    marks[:, 0], marks[:, -1] = np.minimum(extremes[:, 1], 0), np.maximum(
        extremes[:, 2], 0
    )

    def cells(batch: pa.Array) -> pa.Array:
        columns = [
            np.searchsorted(bounds[1:-1], values)
            for bounds, values in zip(marks, as_matrix(batch, width).T)
        ]
        return to_binary(
            np.array(columns, np.uint8).T.ravel(), np.arange(len(batch) + 1) * width
        )

    per_core = max(
        _MIN_BLOCK_ROWS, count // rows.sparkSession.sparkContext.defaultParallelism + 1
    )
    blocks = count // (block_rows or min(per_core, _tile_rows(width))) + 1
    block = pmod(xxhash64("id"), lit(blocks))
    entries = vectors.select(
        block.alias("block"),
        "id",
        arrow_udf(cells, "binary")("vector").alias("cells"),
        "vector",
    )
    return ApproximationFile(stage(entries), marks, blocks)


def exact_top_k(
    index: ApproximationFile,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Each query's `k` highest inner products (all, if fewer): `query_id`, `rank` from 1, the id and `score`.

    The row with the query's own id is no candidate, and ties go to the smaller id. If all vectors are whole
    numbers, so are the scores; one beyond the range of a long is the nearest long. Queries are cleaned like
    indexed rows. No queries or an empty index give an empty result.
    """
    queries = stage(one_per_id(usable_vectors(queries, id_column, vector_column)))
    is_whole = (
        dict(queries.dtypes)["vector"]
        == dict(index.entries.dtypes)["vector"]
        == "array<bigint>"
    )
    marks = index.marks

    def search(
        asked: pa.Table, block: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ids = block["id"].to_numpy()
        vectors = as_matrix(block["vector"], len(marks))
        points = as_matrix(asked["vector"], len(marks))
        bounds = score_bounds(
            points, from_binary(block["cells"], np.uint8).reshape(vectors.shape), marks
        )
        for own_id, point, (floors, ceilings) in zip(
            asked["id"].to_numpy(), points, bounds
        ):
            yield read_until_certain(
                point,
                candidates(floors, ceilings, ids != own_id, k),
                ceilings,
                vectors,
                ids,
                k,
            )

    probes = every_block(queries, index.blocks)
    score_type = "long" if is_whole else "double"
    found = search_blocks(
        probes,
        index.entries,
        search,
        k,
        queries.count(),
        score_type,
        _tile_rows(len(marks)),
    )
    return found.withColumnRenamed("id", id_column)


def score_bounds(
    points: np.ndarray, cells: np.ndarray, marks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query point, the least and the greatest score that a vector in each row of `cells` can have."""
    components = np.arange(len(marks))
    low = marks[:, :-1][components, cells]
    high = marks[:, 1:][components, cells]
    # The cells are widened by more than the rounding errors of the products can add up to.
    centres = (low + high) / 2
    radii = (high - low) / 2 + 1e-9 * (np.abs(low) + np.abs(high))
    per_scan = _BOUNDS_PER_SCAN // len(cells) + 1
    for start in range(0, len(points), per_scan):
        some = points[start : start + per_scan].astype(np.float64)
        middle = some @ centres.T
        leeway = np.abs(some) @ radii.T
        floors = middle - leeway
        ceilings = middle + leeway
        if points.dtype.kind == "i":
            floors = np.minimum(floors, _LONG.max)
            ceilings = np.maximum(ceilings, _LONG.min)
        yield from zip(floors, ceilings)


def candidates(
    floors: np.ndarray, ceilings: np.ndarray, allowed: np.ndarray, k: int
) -> np.ndarray:
    """The allowed rows that `k` others are not sure to beat, most promising first."""
    rows = np.flatnonzero(allowed)
    if len(rows) > k:
        rows = rows[ceilings[rows] >= np.partition(floors[rows], -k)[-k]]
    return rows[np.argsort(-ceilings[rows])]


def read_until_certain(
    point: np.ndarray,
    waiting: np.ndarray,
    ceilings: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Score the `waiting` rows in order, until none that is left can beat or tie with the k-th best."""
    rows = waiting[:0]
    scores = _inner_products(vectors[:0], point)
    step = _ROWS_PER_READ
    while waiting.size and (len(rows) < k or ceilings[waiting[0]] >= scores[-1]):
        read = waiting[:step]
        waiting = waiting[step:]
        step = 2 * step
        rows, scores = best_rows(
            np.append(rows, read),
            np.append(scores, _inner_products(vectors[read], point)),
            ids,
            k,
        )
    return rows, scores


def _tile_rows(width: int) -> int:
    return _COMPONENTS_PER_TILE // max(1, width) + 1


def _inner_products(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Row by row, so that equal vectors get equal scores wherever they stand."""
    products = (vectors * point).sum(axis=1)
    if products.dtype.kind == "i":
        for row in np.flatnonzero(
            np.abs(vectors * point.astype(np.float64)).sum(axis=1) > 2.0**62
        ):
            exact = sum(
                one * other for one, other in zip(vectors[row].tolist(), point.tolist())
            )
            products[row] = min(max(exact, _LONG.min), _LONG.max)
    return products
