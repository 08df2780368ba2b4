"""Connected components of an edge list, sped up by first contracting the edges within each partition."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tallyward.llm.batches import MEGABYTE
from tallyward.operators.graph import connected_components
from tallyward.operators.skew import skew_aware_join, source_bytes
from tallyward.runtime.scratch import stage

_STORED_BYTES_PER_TASK = 16 * MEGABYTE


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node ID in its `component`. `edges_df` has columns `a` and `b`."""
    edges_df = stage(edges_df)
    num_partitions = max(1, math.ceil(source_bytes(edges_df) / _STORED_BYTES_PER_TASK))
    return stage(
        connected_components(
            edges_df.coalesce(num_partitions).mapInArrow(
                _contract_edges, edges_df.schema
            )
        )
    )


def with_component(
    df: DataFrame, components_df: DataFrame, node_column: str, output_column: str
) -> DataFrame:
    """Add the component ID of `node_column` as `output_column`. An isolated node is its own component."""
    return skew_aware_join(
        df, components_df.toDF(node_column, output_column), [node_column]
    ).withColumn(output_column, coalesce(output_column, node_column))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one star graph per local component, preserving connectivity."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
        return_inverse=True,
    )
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch([nodes, nodes[parents]], schema=edges.schema)
