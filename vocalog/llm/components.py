"""Connected components of an edge table, using per-partition union-find and iterative graph contraction."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, coalesce, col, first, inline, lag, struct

from vocalog.operators.joins import salted_join
from vocalog.session import stage

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` of the edges `a`-`b` (non-null longs) with its `component`, the smallest reachable node id.

    Each task runs union-find on about `links_per_task` edges. Edges are range-partitioned on both endpoints, so those
    of a high-degree node span many tasks. When tasks assign different roots to a node, those roots are connected in the
    next, smaller graph. `edges` is read more than once, so it should be materialized.
    """
    a, b, root = col("a"), col("b"), col("root")
    # A node has at most one root from each task.
    node_window = Window.partitionBy("node").orderBy(root)
    edges, levels = edges.filter(a != b), []
    while n_edges := edges.count():
        symmetric_edges = edges.select(
            inline(array(struct(a, b), struct(b.alias("a"), a.alias("b"))))
        )
        partitioned = symmetric_edges.repartitionByRange(
            math.ceil(n_edges / links_per_task), a, b
        )
        roots = stage(
            partitioned.mapInArrow(_find_local_roots, "node long, root long")
            .withColumns(
                {
                    "component": first(root).over(node_window),
                    "before": lag(root).over(node_window),
                }
            )
            .filter(~root.eqNullSafe(col("before")))
        )
        levels.append(
            roots.filter(root == col("component")).select("node", "component")
        )
        edges = (
            roots.select(root.alias("a"), col("component").alias("b"))
            .filter(a != b)
            .distinct()
        )
    components = levels.pop() if levels else edges.toDF("node", "component")
    for level in reversed(levels):
        components = merge_components(level, components)
    return components


def merge_components(components: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel each `component` that appears as a `node` in `mapping` with the component it maps to.

    The join is salted by `node` to avoid skew from very large components.
    """
    lookup = mapping.select(
        col("node").alias("component"), col("component").alias("merged")
    )
    joined = salted_join(components, lookup, ["component"], spread_by="node")
    return joined.withColumn("component", coalesce("merged", "component")).select(
        components.columns
    )


def _find_local_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edges := [np.stack([batch["a"], batch["b"]], axis=1) for batch in batches]:
        nodes, node_indices = np.unique(np.concatenate(edges), return_inverse=True)
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes[_union_find(node_indices.reshape(-1, 2), len(nodes))],
            }
        )


def _union_find(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's component, using union by minimum root and path compression."""
    parent = np.arange(n_nodes)
    while len(edges):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    return parent
