"""Distributed connected components, using edge contraction within partitions and pointer jumping across them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct

from formbook.sources.scratch import materialize

EDGES_PER_BATCH = 1 << 20
"""Number of edges a task buffers in memory, regardless of partition size."""

EDGE_SCHEMA = "node long, parent long"


def contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Contract a 2 x N array of edge endpoints to one edge from each node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    labels = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(labels, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        endpoints = labels[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[labels]])[:, labels != np.arange(len(nodes))]


def _contract_edges(edges: DataFrame, edges_per_step: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = [np.zeros((2, 0), np.int64)]
        for batch in batches:
            buffer.append(
                np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()])
            )
            if sum(chunk.shape[1] for chunk in buffer) >= edges_per_step:
                contracted = contract_to_stars(np.concatenate(buffer, axis=1))
                # The last node may have more edges in the next batch.
                is_last_node = contracted[0] == buffer[-1][0, -1]
                buffer = [contracted[:, is_last_node]]
                yield pa.record_batch(
                    list(contracted[:, ~is_last_node]), ["node", "parent"]
                )
        yield pa.record_batch(
            list(contract_to_stars(np.concatenate(buffer, axis=1))), ["node", "parent"]
        )

    # Sorting keeps each node's edges contiguous and makes the output deterministic across task retries.
    return edges.sortWithinPartitions("node", "parent").mapInArrow(
        contract_partition, EDGE_SCHEMA
    )


def connected_components(
    edges_df: DataFrame, max_tasks: int, edges_per_step: int = EDGES_PER_BATCH
) -> DataFrame:
    """Return each ``node`` and its ``component``, the smallest node reachable from it. Root nodes are omitted.

    ``edges_df`` has two integer columns. Edge direction, duplicates, self-loops and edges with a null are ignored.
    A high-degree node's edges are never gathered into one task: contraction leaves it one edge per step to a smaller
    node, and edges from larger nodes are partitioned by those nodes. The more edges each of the ``max_tasks`` tasks
    processes, the fewer iterations are needed.
    """
    node, parent = col("node"), col("parent")
    edges = (
        edges_df.toDF("node", "parent")
        .filter(node != parent)
        .select(node.cast("long"), parent.cast("long"))
    )
    edges = _contract_edges(edges, edges_per_step)
    while True:
        forest = materialize(
            _contract_edges(
                edges.repartition(node).coalesce(max_tasks), edges_per_step
            ),
            "forest",
        )
        as_child = struct(node.alias("parent"), parent.alias("above"))
        as_parent = struct(
            parent.alias("parent"), lit(None).cast("long").alias("above")
        )
        by_endpoint = forest.select(inline(array(as_child, as_parent))).groupBy(
            "parent"
        )
        node_stats = by_endpoint.agg(
            F.min("above").alias("above"), count("*").alias("mentions")
        )
        unconverged = materialize(
            node_stats.filter("above IS NOT NULL AND mentions > 1").coalesce(max_tasks),
            "unsettled",
        )
        if unconverged.isEmpty():
            return forest.toDF("node", "component")
        edges = forest.join(unconverged, "parent", "left").select(
            node, coalesce("above", "parent").alias("parent")
        )
