"""Connected components of large graphs, as DataFrame joins.

``connected_components`` alternates two steps over the edge table until it no
longer changes: every node hands its smallest neighbour to its larger
neighbours, then to its smaller ones.  The number of passes grows with the
logarithm of the longest path, and a node with very many neighbours only
appears as a key that Spark aggregates before the shuffle or splits in a join.
Each pass is checkpointed to the session's shared folder, so a lost executor
costs one pass.

``spanning_links`` does the same for the few links one task has found, so that
a task hands on a tree instead of every pair.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from honeyflow.session import work_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``links``; component is its smallest node.

    ``links`` holds undirected pairs of bigint nodes.  Pairs with a null end
    and self-links are ignored, repeated pairs count once; nodes without any
    link to another node do not appear.
    """
    work_dir(links.sparkSession)  # makes sure that checkpoints have a shared folder
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
             .distinct().checkpoint())
    state = _state(edges)
    while state[0]:
        edges = _small_star(_large_star(edges)).checkpoint()
        after = _state(edges)
        if after == state:
            break
        state = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest one around the node."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .where("u != v").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them (here u > v)."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least).where("u != v").distinct()


def spanning_links(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For ``n`` local nodes linked by index pairs: each node's smallest reachable index."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while True:
            up = root[root]
            if np.array_equal(up, root):
                break
            root = up
        if np.array_equal(before, root):
            break
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    return root
