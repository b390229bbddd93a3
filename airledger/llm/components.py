"""Distributed connected components for graphs too large for a single task."""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from airledger.operators.combining import join_by_size
from airledger.runtime import checkpoint

# The parent is always the smaller of an edge's two node IDs.
EDGE_SCHEMA = "node long, parent long"
_EDGES_PER_TASK = 2**18


class UnionFind:
    """Union-find over the nodes of one batch, reducing any number of edges to at most one per node."""

    def __init__(self, *nodes: np.ndarray):
        self._nodes = np.unique(np.concatenate(nodes))
        self._roots = np.arange(len(self._nodes))

    def numbers(self, nodes: np.ndarray) -> np.ndarray:
        """Map node IDs to the indices used by ``link``."""
        return np.searchsorted(self._nodes, nodes)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of each pair of node indices."""
        while (roots_differ := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[roots_differ]]
            right = self._roots[right[roots_differ]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def edges(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to the smallest node in its component."""
        has_parent = self._roots != np.arange(len(self._roots))
        return pa.record_batch(
            {
                "node": self._nodes[has_parent],
                "parent": self._nodes[self._roots[has_parent]],
            }
        )


def _merge_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge components within a partition without a shuffle, buffering a bounded number of edges at a time."""
    buffer = []
    for batch in chain(batches, [None]):
        if buffer and (batch is None or sum(map(len, buffer)) >= _EDGES_PER_TASK):
            endpoints = [column.to_numpy() for column in pa.Table.from_batches(buffer)]
            union_find, buffer = UnionFind(*endpoints), []
            union_find.link(*map(union_find.numbers, endpoints))
            yield union_find.edges()
        buffer.append(batch)


def _min_parents(edges: DataFrame, num_partitions: int) -> DataFrame:
    return (
        edges.groupBy("node")
        .agg(F.min("parent").alias("lowest"))
        .coalesce(num_partitions)
    )


def _large_star(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if it has one."""
    joined = join_by_size(
        edges,
        _min_parents(edges, num_partitions).withColumnRenamed("node", "parent"),
        ["parent"],
        "left",
    )
    return joined.selectExpr("node", "coalesce(lowest, parent) AS parent")


def _small_star(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Attach each node and its other parents to the node's minimum parent."""
    joined = join_by_size(edges, _min_parents(edges, num_partitions), ["node"])
    return joined.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _is_star_forest(edges: DataFrame, num_partitions: int) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("any(is_child) AND count(*) > 1").alias("is_between")
    )
    return nodes.filter("is_between").coalesce(num_partitions).isEmpty()


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return one edge from each non-root node to its root, the smallest node in its component.

    ``edges`` must follow ``EDGE_SCHEMA``. This alternates the small-star and large-star steps of Kiveris et al.
    (2014), which never increase the edge count and converge in a number of iterations logarithmic in component
    size. Minima are aggregated and joined back, so a node's neighbours need not fit in one task, and each
    iteration is checkpointed. The partition count is derived from the edge count, because the edges are far
    smaller than the corpus that the session's partitioning is tuned for.
    """
    edges = checkpoint(edges)
    num_partitions = edges.count() // _EDGES_PER_TASK + 1
    while True:
        edges = checkpoint(
            edges.distinct()
            .coalesce(num_partitions)
            .mapInArrow(_merge_local_components, EDGE_SCHEMA)
        )
        if _is_star_forest(edges, num_partitions):
            return edges
        edges = _large_star(
            checkpoint(_small_star(edges, num_partitions)), num_partitions
        )
