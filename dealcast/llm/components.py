"""Distributed connected components for graphs of any size.

Edges always point from a node to a smaller ``root``. Each iteration redirects every edge to its
root's smallest root, then contracts the edges within each task into stars. These are the large-star
and small-star steps of Kiveris et al. (2014); the second contracts a whole batch of edges at once,
so few iterations are needed. Every iteration is materialized, and no task has to hold a whole
component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcast.llm.batches import Batches, ColumnBatch, map_batches, batch_by_group
from dealcast.llm.frames import salted_left_join
from dealcast.sources.scratch import materialize

EDGES_PER_BATCH = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Expects ``(node, root)`` edges with ``node > root``. The smallest node of each component has no
    row in the result.
    """
    edges = materialize(_contract_edges(edges))
    while not _is_star_forest(edges):
        min_roots = edges.groupBy("node").agg(F.min("root").alias("onward"))
        redirected = salted_left_join(
            edges, min_roots.withColumnRenamed("node", "root"), "root", F.col("node")
        )
        redirected = redirected.select(
            "node", F.coalesce("onward", "root").alias("root")
        )
        edges = materialize(_contract_edges(redirected))
    return edges.distinct()


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(nodes, roots)``, linking each non-root node to its component's smallest node."""
    nodes, endpoint_idx = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoint_idx, 2)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    is_non_root = nodes != nodes[root]
    return nodes[is_non_root], nodes[root[is_non_root]]


def _contract_edges(edges: DataFrame) -> DataFrame:
    def contract_partition(batches: Batches) -> Iterator[ColumnBatch]:
        for table in batch_by_group(batches, "node", EDGES_PER_BATCH):
            node, root = to_star_edges(
                table["node"].to_numpy(), table["root"].to_numpy()
            )
            yield {"node": node, "root": root}

    edges_by_node = edges.repartition("node").sortWithinPartitions("node")
    return map_batches(edges_by_node, contract_partition, "node long, root long")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root, treating each root as its own root."""
    assignments = edges.select(F.explode(F.array("node", "root")).alias("node"), "root")
    conflict_flags = assignments.groupBy("node").agg(
        (F.min("root") != F.max("root")).alias("disputed")
    )
    return conflict_flags.filter("disputed").count() == 0
