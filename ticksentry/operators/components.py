"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. The number of iterations grows with
the logarithm of the graph's size, not with its diameter, and no iteration adds edges. Before the first iteration,
each task contracts the components within each of its edge batches into stars, which saves most iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksentry.operators.frames import union_by_name
from ticksentry.operators.joins import lookup_join
from ticksentry.session import register_pickle_by_value
from ticksentry.workspace import Snapshot

register_pickle_by_value(__name__)


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace the edges ``(src, dst)`` with one edge from each non-root node to its component's minimum node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, len(src))
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    is_leaf = nodes != nodes[root]
    return nodes[is_leaf], nodes[root][is_leaf]


def _contract_batches_to_stars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            list(compute_star_edges(batch["a"].to_numpy(), batch["b"].to_numpy())),
            ["high", "low"],
        )


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges, _find_min_neighbours(edges, "low"), ["low"], salt_by=["high"], how="left"
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    joined = lookup_join(
        edges, _find_min_neighbours(edges, "high"), ["high"], salt_by=["low"]
    )
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has degree 1."""
    endpoints = union_by_name(
        edges.select(F.col("high").alias("node"), "low"),
        edges.select(F.col("low").alias("node")),
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("low").alias("lower"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("lower") > 0) & (F.col("degree") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the undirected edges ``(a, b)`` to its component's minimum node, ``root``.

    Nodes are 64-bit integers. Roots and isolated nodes get no row. Each iteration is materialized in the shared workspace.
    """
    clustered_edges = (
        edges.select("a", "b").hint("rebalance", "a").sortWithinPartitions("a")
    )
    snapshot = Snapshot(
        clustered_edges.mapInArrow(_contract_batches_to_stars, "high long, low long")
    )
    while not _is_star_forest(snapshot.rows):
        with snapshot as current_edges:
            snapshot = Snapshot(_small_star(_large_star(current_edges)))
    return snapshot.rows.select(F.col("high").alias("node"), F.col("low").alias("root"))
