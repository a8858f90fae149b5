"""Graph algorithms for arbitrary depth. Both converge in O(log depth) iterations."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfready.cluster import materialize, parallelism
from shelfready.operators.skew import skew_safe_join

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Compute the connected components of a two-column DataFrame of undirected edges.

    Returns ``node`` and ``component``, the smallest node ID in its component. Nodes that have only
    self-loops are excluded.

    Edges are split into partitions of bounded size, at least one per core, and each task contracts
    its partition. Nodes that span partitions link the local components into a smaller graph, which
    is solved recursively.
    """
    return _compute_components(edges, edges_per_task, parallelism(edges.sparkSession))


def _compute_components(
    edges: DataFrame, edges_per_task: int, min_partitions: int = 1
) -> DataFrame:
    edges = materialize(
        edges.toDF("node", "component").where("node != component").distinct()
    )
    n_edges = edges.count()
    n_partitions = max(min_partitions, math.ceil(n_edges / edges_per_task))
    if n_partitions == 1 or not n_edges:
        return materialize(_contract_partitions(edges.coalesce(1)))

    # Partition by the larger endpoint hash to co-locate adjacent edges. Unlike hash partitioning,
    # range partitioning also spreads the edges of a high-degree node evenly.
    endpoint_hashes = [
        F.xxhash64(F.lit(n_edges), endpoint) for endpoint in edges.columns
    ]
    partitioned_edges = edges.repartitionByRange(
        n_partitions, F.greatest(*endpoint_hashes), F.least(*endpoint_hashes)
    )
    labels = materialize(_contract_partitions(partitioned_edges))
    # A node has at most one label per partition, which bounds the window size.
    labels = labels.withColumn(
        "least", F.min("component").over(Window.partitionBy("node"))
    )
    merged_components = _compute_components(
        labels.select("component", "least"), edges_per_task
    )
    return materialize(
        labels.select("node", "least")
        .distinct()
        .transform(
            skew_safe_join, merged_components.toDF("least", "merged"), "least", "left"
        )
        .selectExpr("node", "coalesce(merged, least) AS component")
    )


def _contract_partitions(partitioned_edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node ID reachable within its partition."""

    def contract_partition(batches):
        batches = list(batches)
        if not batches:
            return
        edges = pa.Table.from_batches(batches)
        endpoints = pa.concat_arrays(
            [*edges[0].chunks, *edges[1].chunks]
        ).dictionary_encode()
        sort_order = pc.sort_indices(endpoints.dictionary).to_numpy()
        nodes = endpoints.dictionary.take(sort_order)
        src, dst = np.split(np.argsort(sort_order)[endpoints.indices.to_numpy()], 2)
        root = np.arange(len(nodes))
        # Union-find: attach each edge's larger root to the smaller one, then compress paths.
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch([nodes, nodes.take(root)], edges.schema)

    return partitioned_edges.mapInArrow(contract_partition, partitioned_edges.schema)


def resolve_chain_ends(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the ``end`` of its chain and the number of ``hops`` to reach it.

    ``edges`` has two columns: a node and its single successor. Pointer jumping doubles the distance
    covered in each iteration. ``end`` and ``hops`` are null if the node's path enters a cycle.
    """
    paths = edges.toDF("node", "end").selectExpr("*", "1L AS hops", "false AS ended")
    n_unresolved = None
    while True:
        next_paths = paths.toDF("end", "next_end", "next_hops", "next_ended")
        extended_paths = skew_safe_join(
            paths.where("NOT ended"), next_paths, "end", "left"
        ).selectExpr(
            "node",
            "coalesce(next_end, end) AS end",
            "hops + zeroifnull(next_hops) AS hops",
            "next_ended IS NOT FALSE AS ended",
        )
        paths = materialize(extended_paths.union(paths.where("ended")))
        # Each iteration resolves at least one acyclic path, so no progress means only cycles remain.
        prev_n_unresolved = n_unresolved
        n_unresolved = paths.where("NOT ended").count()
        if n_unresolved in (0, prev_n_unresolved):
            return paths.selectExpr(
                "node",
                "if(ended, end, null) AS end",
                "if(ended, int(hops), null) AS hops",
            )
