"""Connected components: task-local union-find to prune dense edges, then a distributed algorithm."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labor_signals.operators.joins import join_lookup
from labor_signals.storage.folders import materialize


class UnionFind:
    """Disjoint sets over a task's items. Memory use is independent of the number of edges."""

    def __init__(self, ids: np.ndarray):
        self._ids, self._nodes = np.unique(ids, return_inverse=True)
        self._roots = np.arange(len(self._ids))

    def connect(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of each (`left`, `right`) pair of indices into `ids`."""
        left = self._nodes[left]
        right = self._nodes[right]
        while (is_disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[is_disjoint]]
            right = self._roots[right[is_disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def connected(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of indices belongs to the same component."""
        return self._roots[self._nodes[left]] == self._roots[self._nodes[right]]

    def smallest(self) -> np.ndarray:
        """Return the smallest id in each item's component."""
        return self._ids[self._roots[self._nodes]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for each non-root node in the (`node`, `parent`) edges.

    A component is identified by its root, the smallest node, and every edge must point to a smaller
    node. Each iteration attaches a node to its smallest neighbour, shortcuts it to its grandparent
    and redirects all other edges to the parents of their endpoints (Liu and Tarjan, 2019), so long
    chains converge in few iterations. An iteration is a partial aggregation and two lookup joins,
    which spread a very large component's edges over many tasks, and its result is materialized.
    """
    edges = edges.filter("node != parent").select("node", "parent").distinct()
    edges = changed_edges = materialize(edges, "links").read()
    while not changed_edges.isEmpty():
        edges = materialize(_contract(edges), "links").read()
        changed_edges = edges.filter("moved")
    return edges.select("node", F.col("parent").alias("component"))


def _contract(edges: DataFrame) -> DataFrame:
    min_parents = materialize(
        edges.groupBy("node").agg(F.min("parent").alias("up")), "parents"
    )
    reversed_edges = edges.selectExpr("parent AS node", "node AS child")
    reversed_edges = join_lookup(
        reversed_edges, min_parents, "node", spread_by="child", how="left"
    )
    enriched_edges = reversed_edges.selectExpr(
        "child AS node", "node AS parent", "up AS above"
    )
    enriched_edges = join_lookup(
        enriched_edges, min_parents, "node", spread_by="parent", keys=edges
    )
    grandparent = F.coalesce("above", "parent")
    is_tree_edge = F.col("parent") == F.col("up")
    updated_edges = enriched_edges.select(
        F.when(is_tree_edge, F.col("node"))
        .otherwise(F.greatest("up", grandparent))
        .alias("node"),
        F.least("up", grandparent).alias("parent"),
        (~is_tree_edge | F.col("above").isNotNull()).alias("moved"),
    )
    grouped_edges = updated_edges.filter("node != parent").groupBy("node", "parent")
    return grouped_edges.agg(F.max("moved").alias("moved"))
