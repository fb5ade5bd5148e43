"""Connected components of a graph given as edges between integer ids."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoplake.llm.corpus import stored_result
from hoplake.operators.skew import lookup_join
from hoplake.scratch import materialize


class UnionFind:
    """Vectorised union-find over ``range(size)`` that processes arrays of edges.

    ``roots`` maps each node to the smallest node in its component.
    """

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.roots[a], self.roots[b]
            roots_differ = a != b
            if not roots_differ.any():
                return
            a, b = a[roots_differ], b[roots_differ]
            np.minimum.at(self.roots, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


@stored_result
def connected_components(edges: DataFrame, *, links_per_task: int = 2**19) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with ``component``, its smallest reachable id.

    Each pass range-partitions the edges evenly by endpoint, so a node's edges go to one task
    unless there are too many to fit. Each task contracts its local components to their smallest
    node. The roots assigned to a node by different tasks, at most one per task, are connected in
    the next pass, whose graph is smaller and has about half the diameter.
    """
    n_tasks = -(-edges.count() // links_per_task)
    if n_tasks <= 1:
        return edges.repartition(1).mapInArrow(
            _find_local_roots, "node long, component long"
        )

    symmetric_edges = edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("a", "b")
    )
    partitioned_edges = symmetric_edges.repartitionByRange(n_tasks, "a", "b")
    roots = partitioned_edges.mapInArrow(_find_local_roots, "node long, component long")
    min_root = F.min("component").over(Window.partitionBy("node"))
    roots = roots.select("node", min_root.alias("a"), F.col("component").alias("b"))
    roots = materialize(roots, "roots")
    node_roots = roots.filter(F.col("a") == F.col("b")).select("node", "a").distinct()
    root_edges = materialize(
        roots.filter(F.col("a") != F.col("b")).drop("node").distinct(), "links"
    )
    root_components = connected_components(root_edges, links_per_task=links_per_task)
    root_components = root_components.withColumnRenamed("node", "a")
    joined = lookup_join(
        node_roots, root_components, ["a"], spread_by="node", how="left"
    )
    return joined.select("node", F.coalesce("component", "a").alias("component"))


def _find_local_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [np.column_stack((batch["a"], batch["b"])) for batch in batches]
    if edges:
        nodes, endpoints = np.unique(np.concatenate(edges), return_inverse=True)
        union_find = UnionFind(len(nodes))
        union_find.link(*endpoints.reshape(-1, 2).T)
        yield pa.record_batch({"node": nodes, "component": nodes[union_find.roots]})
