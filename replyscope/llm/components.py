"""Connected components of a graph of any size, by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replyscope.llm.storage import stored


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce links to one per node: each node that isn't the smallest of its group, with that smallest node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        for end in (root[x], root[y], x, y):
            np.minimum.at(new, end, low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def connected_components(links: DataFrame, label: str = "components") -> DataFrame:
    """``node, root`` for every node of ``links (a, b)`` that isn't the smallest of its component.

    Each round points every node's larger neighbours, then its smaller ones, to its smallest
    neighbour. Rounds grow with the logarithm of the longest chain. Nodes with very many
    neighbours are aggregated on the mappers and joined, never gathered in one group.
    """

    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))

    def state(pairs: DataFrame):
        return pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()

    edges = stored(links.select("a", "b").where("a <> b").distinct(), label)
    before = None
    while (now := state(edges)) != before and now[0]:
        before = now
        both = edges.union(edges.select("b", "a"))
        large = both.where("b > a").join(smallest(both), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        low = smallest(down)
        small = down.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", F.col("low").alias("b")))
        edges = stored(small.where("a <> b").distinct(), label)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
