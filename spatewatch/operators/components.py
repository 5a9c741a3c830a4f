"""Connected components for graphs of any size and diameter.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). In each iteration, every task finds the components of a bounded partition of
the edges, each node is mapped to the lowest-hash representative that any task found for it, and
the edges between representatives form the next, smaller graph. The expected number of
iterations is logarithmic, and no task holds more than one partition of edges, regardless of
component size.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spatewatch.limits import max_group_rows
from spatewatch.storage.scratch import materialize


def assign_node_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``node`` ID to each row and materialize the result to keep the IDs stable."""
    return materialize(df.withColumn("node", F.monotonically_increasing_id()), "nodes")


def with_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column identifying each node's connected component.

    ``edges`` has node IDs in ``src`` and ``dst``. Direction and duplicates are ignored.
    """
    edges_per_partition = max_group_rows(nodes.sparkSession)
    mappings = []
    edges = _deduplicate_edges(edges)
    while n_edges := edges.count():
        n_partitions = math.ceil(n_edges / edges_per_partition)
        mapping = _select_representatives(edges, n_partitions, salt=len(mappings))
        mappings.append(mapping)
        if n_partitions == 1:
            break
        edges = _deduplicate_edges(
            _map_to_representatives(
                _map_to_representatives(edges, "src", mapping), "dst", mapping
            )
        )

    nodes = nodes.withColumn("component", F.col("node"))
    if not mappings:
        return nodes
    roots = mappings.pop()
    for mapping in reversed(mappings):
        roots = materialize(_map_to_representatives(mapping, "leader", roots), "roots")
    return _map_to_representatives(nodes, "component", roots)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(F.least("src", "dst"), F.greatest("src", "dst")).toDF(
        "src", "dst"
    )
    return materialize(ordered.where(F.col("src") < F.col("dst")).distinct(), "links")


def _map_to_representatives(
    df: DataFrame, column: str, mapping: DataFrame
) -> DataFrame:
    """Replace each node ID in ``column`` with its representative, if it has one."""
    mapping = mapping.select(
        F.col("member").alias("_member"), F.col("leader").alias("_leader")
    )
    return (
        df.join(mapping, F.col(column) == F.col("_member"), "left")
        .withColumn(column, F.coalesce("_leader", column))
        .drop("_member", "_leader")
    )


def _select_representatives(
    edges: DataFrame, n_partitions: int, salt: int
) -> DataFrame:
    partitioned = (
        edges.repartitionByRange(n_partitions, "src", "dst")
        if n_partitions > 1
        else edges.coalesce(1)
    )
    candidates = partitioned.mapInArrow(
        partial(_find_local_representatives, salt=salt),
        "member bigint, leader bigint, ticket bigint",
    )
    representatives = candidates.groupBy("member").agg(
        F.min_by("leader", "ticket").alias("leader")
    )
    return materialize(representatives, "leaders")


def _find_local_representatives(
    batches: Iterator[pa.RecordBatch], salt: int
) -> Iterator[pa.RecordBatch]:
    """Map each node in one partition to the connected node with the lowest salted hash."""
    edge_arrays = [np.stack([batch["src"], batch["dst"]]) for batch in batches]
    if not edge_arrays:
        return
    endpoints = np.concatenate(edge_arrays, axis=1).ravel()
    # The hash is one-to-one on 64-bit integers, so hashes uniquely identify nodes.
    hashes = pd.util.hash_array(pd.util.hash_array(endpoints) + np.uint64(salt)).view(
        np.int64
    )
    node_hashes, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    node_ids = endpoints[first_indices]
    roots = find_component_roots(len(node_ids), inverse.reshape(2, -1))
    yield pa.record_batch(
        {"member": node_ids, "leader": node_ids[roots], "ticket": node_hashes[roots]}
    )


def find_component_roots(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the lowest connected node for nodes 0 to n - 1. ``edges`` has one edge per column."""
    parents = np.arange(n_nodes)
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parents
