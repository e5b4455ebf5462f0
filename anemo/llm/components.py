"""Connected components of a link graph, without collecting it anywhere."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemo.session import checkpoint_root


def star_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by a star for each group they connect.

    Returns (node, smallest node of its group) for every node but the
    smallest one: at most one row per node, however many links there were.
    """
    nodes, codes = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = codes[: len(left)], codes[len(left):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two columns of node ids, in any order and with repeats.
    Large-star and small-star steps alternate until nothing changes; each
    step is a grouped minimum and a join, so a node with very many
    neighbours is aggregated before it is shuffled.  Returns ``node`` and
    ``component`` for nodes other than the smallest of their component;
    a graph without links gives no rows.
    """
    checkpoint_root(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    edges = (
        links.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct().checkpoint()
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == seen:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        seen = state
        edges = _small_star(_large_star(edges)).checkpoint()


def _large_star(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a node moves to the node's smallest neighbour."""
    smallest = (
        edges.select(F.col("lo").alias("at"), F.col("lo").alias("low"))
        .unionAll(edges.select("hi", "lo"))
        .groupBy("at").agg(F.min("low").alias("low"))
    )
    return edges.join(smallest, edges.lo == smallest.at).select("hi", F.col("low").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours all move to the smallest of them."""
    smallest = edges.groupBy(F.col("hi").alias("at")).agg(F.min("lo").alias("low"))
    joined = edges.join(smallest, edges.hi == smallest.at)
    return (
        joined.where("lo != low").select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
        .unionAll(smallest.select(F.col("at").alias("hi"), F.col("low").alias("lo")))
        .distinct()
    )
