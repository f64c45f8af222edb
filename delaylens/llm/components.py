"""Distributed connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from delaylens.operators.lookup import join_lookup
from delaylens.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its component. Edges require ``high`` > ``low``.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until the graph is a star forest.
    The steps never increase the edge count and use only min aggregations and many-to-one joins, so no
    task collects a node's adjacency list. Each iteration ends with a reliable checkpoint.
    """
    edges = materialize(edges.select("high", "low").distinct())
    while not _is_star_forest(edges):
        large_star = join_lookup(
            edges, _min_neighbours(edges).withColumnRenamed("high", "low"), ["low"]
        )
        large_star = large_star.select("high", coalesce("least", "low").alias("low"))
        new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
        small_star = join_lookup(large_star, _min_neighbours(large_star), ["high"])
        edges = materialize(
            small_star.select(
                new_high.alias("high"), col("least").alias("low")
            ).distinct()
        )
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's local edges to at most one ``high`` to ``low`` edge per node, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate((src, dst)), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.filter("is_high = 1 AND degree > 1").count() == 0
