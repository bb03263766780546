"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.lookups import skew_join
from tillcast.sources.locations import materialize


def reduce_edges(
    batches: Iterable[np.ndarray], held_links: int = 500_000
) -> Iterator[np.ndarray]:
    """Reduce (2, n) edge arrays to fewer edges with the same connectivity, buffering up to about ``held_links``."""
    buffer = np.empty((2, 0), np.int64)
    for edges in batches:
        buffer = np.hstack([buffer, _contract_to_stars(edges)])
        if (
            buffer.shape[1] > held_links
            and (buffer := _contract_to_stars(buffer)).shape[1] > held_links // 2
        ):
            yield buffer
            buffer = buffer[:, :0]
    yield _contract_to_stars(buffer)


def _contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Return one edge from each non-root node to its root, the smallest node reachable through the given edges."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(nodes))
    return np.stack([nodes[is_leaf], nodes[roots[is_leaf]]])


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a ``node`` to a smaller ``root``.

    The smallest node has no row of its own. Alternates the large-star and small-star steps of Kiveris et al. (2014)
    until only stars remain. The iteration count is roughly logarithmic in the longest path. Each iteration is
    materialized, so losing an executor only reruns its tasks from the current iteration.
    """
    while True:
        edges = materialize(edges.distinct(), "links")
        endpoints = edges.select("node", "root").union(edges.select("root", "root"))
        nodes = endpoints.groupBy("node").agg(
            F.min("root").alias("lowest"), F.count("*").alias("degree")
        )
        nodes = materialize(nodes, "nodes")
        if nodes.filter(
            (F.col("lowest") < F.col("node")) & (F.col("degree") > 1)
        ).isEmpty():
            return edges
        large_star = skew_join(
            edges, nodes.withColumnRenamed("node", "root"), ["root"], "degree"
        )
        large_star = large_star.select("node", F.col("lowest").alias("root")).distinct()
        min_roots = large_star.groupBy("node").agg(F.min("root").alias("lowest"))
        root_edges = (
            large_star.join(min_roots, "node")
            .filter(F.col("root") != F.col("lowest"))
            .select("root", "lowest")
        )
        edges = min_roots.union(root_edges).toDF("node", "root")
