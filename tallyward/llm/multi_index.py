"""Approximate nearest neighbours by cosine, with an inverted multi-index.

The two halves of each unit vector are quantised apart, and a pair of centroids is a cell. A query visits cells
in the order of their summed distances until it has met enough entries, which are then ranked by their exact
cosine. See Babenko and Lempitsky, "The Inverted Multi-Index" (2012).
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    exists,
    size,
    zeroifnull,
)

from tallyward.llm.batches import mix, offsets_of, run_starts, to_binary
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

MAX_CENTROIDS = 1024

_ENTRIES_PER_CELL = 8
_MIN_CENTROIDS = 16
_LLOYD_STEPS = 12
_POINTS_PER_STEP = 4096


@dataclass(frozen=True)
class Codebooks:
    """The centroids of the first and of the second half."""

    first: np.ndarray
    second: np.ndarray

    @property
    def width(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def distances(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per unit vector, the squared distances of its halves to their centroids, up to a constant."""
        first, second = np.split(
            _unit_rows(vectors, self.width), [self.first.shape[1]], axis=1
        )
        return _distances(first, self.first), _distances(second, self.second)

    def cells(self, vectors: pa.Array) -> pa.Array:
        first, second = self.distances(vectors)
        return pa.array(
            first.argmin(axis=1) * len(self.second) + second.argmin(axis=1), pa.int32()
        )


@dataclass(frozen=True)
class MultiIndex:
    """The `block`, `cell`, `id` and `vector` of every row.

    Cells lie one after the other from the broadcast `offsets`, and that line is cut into blocks of about
    `block_rows` entries, so a crowded cell spans several.
    """

    entries: DataFrame
    codebooks: Codebooks
    offsets: Broadcast
    block_rows: int

    @property
    def count(self) -> int:
        return int(self.offsets.value[-1])


def build_multi_index(
    rows: DataFrame,
    sample_rows: int = 20_000,
    block_rows: int = 4096,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> MultiIndex:
    """Index every vector, with codebooks fitted by k-means on at most `sample_rows` of them.

    Rows without an id and vectors that are null, zero or hold a null or non-finite component take no part. Of
    rows that share an id, the least vector counts. Short vectors are padded with zeros, and other columns ignored.
    """
    vectors = _directions(rows, id_column, vector_column)
    count, width = vectors.agg(F.count("*"), zeroifnull(F.max(size("vector")))).first()
    sample = _unit_rows(
        sample_of(vectors, count, sample_rows, seed).toArrow()["vector"], width
    )
    centroids = min(
        MAX_CENTROIDS, max(_MIN_CENTROIDS, round((count / _ENTRIES_PER_CELL) ** 0.5))
    )
    codebooks = Codebooks(
        *(
            _k_means(half, centroids, seed)
            for half in np.split(sample, [width // 2], axis=1)
        )
    )

    def cells(batch: pa.Array) -> pa.Array:
        return codebooks.cells(batch)

    placed = vectors.withColumn("cell", arrow_udf(cells, "int")("vector"))
    filled = placed.groupBy("cell").count().toArrow()
    sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
    sizes[filled["cell"].to_numpy()] = filled["count"].to_numpy()
    offsets = rows.sparkSession.sparkContext.broadcast(offsets_of(sizes))

    def blocks(cell: pa.Array, ids: pa.Array) -> pa.Array:
        start = offsets.value[cell.to_numpy()]
        end = offsets.value[cell.to_numpy() + 1]
        return pa.array(
            (start + mix(ids.to_numpy().view(np.uint64)).view(np.int64) % (end - start))
            // block_rows
        )

    entries = placed.withColumn("block", arrow_udf(blocks, "long")("cell", "id"))
    return MultiIndex(stage(entries), codebooks, offsets, block_rows)


def calibrate_candidates(
    index: MultiIndex,
    k: int = 5,
    target_recall: float = 0.98,
    sample_queries: int = 400,
    seed: int = 1,
) -> int:
    """How many entries a query must meet to find `target_recall` of its `k` nearest neighbours.

    It is measured against brute force, with at most `sample_queries` indexed vectors as queries.
    """
    queries = stage(
        sample_of(
            index.entries.select("id", "vector"), index.count, sample_queries, seed
        )
    )
    probes = every_block(queries, index.count // index.block_rows + 1)
    nearest = _rerank(probes, index, k, sample_queries).select("query_id", "id")
    wanted = index.entries.join(broadcast(nearest), "id").groupBy(
        col("query_id").alias("id")
    )
    wanted = (
        wanted.agg(collect_list("cell").alias("cells"))
        .join(broadcast(queries), "id")
        .toArrow()
    )

    sizes = np.diff(index.offsets.value).tolist()
    needed = []
    for cells, *distances in zip(
        wanted["cells"].to_pylist(), *index.codebooks.distances(wanted["vector"])
    ):
        met, missing = 0, len(cells)
        for cell in cells_by_distance(*distances):
            needed += [met + 1] * cells.count(cell)
            met = met + sizes[cell]
            missing = missing - cells.count(cell)
            if not missing:
                break
    return (
        int(np.quantile(needed, target_recall, method="higher"))
        if needed
        else index.count
    )


def nearest_neighbours(
    index: MultiIndex,
    queries: DataFrame,
    k: int = 5,
    candidates: int | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Each query's `k` nearest entries found (all, if fewer): `query_id`, `rank` from 1, the id and the cosine `score`.

    A query visits whole cells until it has met `candidates` entries; by default `calibrate_candidates` decides.
    It is sent only to the blocks that hold those cells. The row with its own id is no candidate, and ties go to
    the smaller id. Queries are cleaned like indexed rows. No queries or an empty index give an empty result.
    """
    queries = _directions(queries, id_column, vector_column)
    enough = max(candidates or calibrate_candidates(index, k), k + 1)
    codebooks = index.codebooks
    offsets = index.offsets
    block_rows = index.block_rows

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.diff(offsets.value).tolist()
        for batch in batches:
            for row, distances in enumerate(zip(*codebooks.distances(batch["vector"]))):
                blocks, cells = _by_block(
                    _visited(cells_by_distance(*distances), sizes, enough),
                    offsets.value,
                    block_rows,
                )
                yield batch.take(np.full(len(blocks), row)).append_column(
                    "block", blocks
                ).append_column("cells", cells)

    probes = queries.mapInArrow(
        visits, f"id long, vector {queries.dtypes[1][1]}, block long, cells binary"
    )
    return _rerank(probes, index, k, queries.count()).withColumnRenamed("id", id_column)


def cells_by_distance(first: np.ndarray, second: np.ndarray) -> Iterator[int]:
    """All cells in the order of the summed distances of their two centroids. A heap holds the frontier."""
    rows = np.argsort(first).tolist()
    columns = np.argsort(second).tolist()
    down = first[rows].tolist()
    across = second[columns].tolist()
    frontier = [(down[0] + across[0], 0, 0)]
    while frontier:
        _, row, column = heapq.heappop(frontier)
        yield rows[row] * len(columns) + columns[column]
        if column + 1 < len(columns):
            heapq.heappush(frontier, (down[row] + across[column + 1], row, column + 1))
        if column == 0 and row + 1 < len(rows):
            heapq.heappush(frontier, (down[row + 1] + across[0], row + 1, 0))


def _visited(cells: Iterator[int], sizes: list[int], enough: int) -> np.ndarray:
    visited = []
    for cell in cells:
        if sizes[cell]:
            visited.append(cell)
            enough -= sizes[cell]
            if enough <= 0:
                break
    return np.array(sorted(visited), np.int32)


def _by_block(
    cells: np.ndarray, offsets: np.ndarray, block_rows: int
) -> tuple[pa.Array, pa.Array]:
    """The blocks that hold entries of the sorted cells, and the packed cells of each."""
    first = offsets[cells] // block_rows
    last = (offsets[cells + 1] - 1) // block_rows
    spans = last - first + 1
    blocks = np.repeat(first - offsets_of(spans)[:-1], spans) + np.arange(spans.sum())
    starts = run_starts(blocks)
    return pa.array(blocks[starts]), to_binary(
        np.repeat(cells, spans), np.append(starts, len(blocks))
    )


def _rerank(probes: DataFrame, index: MultiIndex, k: int, queries: int) -> DataFrame:
    """Rank by exact cosine the entries of each probe's `cells`, or of its whole block if it names none."""
    width = index.codebooks.width

    def search(
        asked: pa.Table, block: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ids = block["id"].to_numpy()
        cells = block["cell"].to_numpy()
        units = _unit_rows(block["vector"], width)
        visited = (
            asked["cells"].to_pylist()
            if "cells" in asked.column_names
            else [None] * len(asked)
        )
        for own_id, point, packed in zip(
            asked["id"].to_numpy(), _unit_rows(asked["vector"], width), visited
        ):
            is_met = packed is None or np.isin(
                cells, np.frombuffer(packed, np.int32), kind="table"
            )
            rows = np.flatnonzero((ids != own_id) & is_met)
            if len(rows) > k:
                rough = units.take(rows, axis=0) @ point
                rows = rows[rough >= np.partition(rough, -k)[-k] - 1e-9]
            # Summed row by row, equal vectors get equal scores wherever they stand.
            yield best_rows(rows, (units[rows] * point).sum(axis=1), ids, k)

    return search_blocks(probes, index.entries, search, k, queries)


def _directions(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vectors = usable_vectors(rows, id_column, vector_column)
    return stage(
        one_per_id(vectors.filter(exists("vector", lambda component: component != 0)))
    )


def _unit_rows(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """The first `width` components of each vector scaled to length 1."""
    matrix = as_matrix(
        vectors, max(width, pc.max(pc.list_value_length(vectors)).as_py() or 0)
    ).astype(np.float64)
    # Scaling by a power of two is exact, and keeps the squares of huge or tiny components in range.
    matrix = np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )
    return (matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True)))[:, :width]


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (centroids * centroids).sum(axis=1) - 2 * points @ centroids.T


def _k_means(points: np.ndarray, count: int, seed: int) -> np.ndarray:
    """At most `count` centroids after a fixed number of Lloyd steps. A rough codebook costs speed, not recall."""
    if not points.size:
        return np.zeros((1, points.shape[1]))
    points = np.unique(points, axis=0)
    centroids = np.random.default_rng(seed).permutation(points)[:count]
    for _ in range(_LLOYD_STEPS):
        parts = np.array_split(points, len(points) // _POINTS_PER_STEP + 1)
        nearest = np.concatenate(
            [_distances(part, centroids).argmin(axis=1) for part in parts]
        )
        sums = np.zeros_like(centroids)
        members = np.bincount(nearest, minlength=len(centroids))
        np.add.at(sums, nearest, points)
        centroids[members > 0] = sums[members > 0] / members[members > 0, None]
    return centroids
