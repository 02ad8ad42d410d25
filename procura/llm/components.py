"""Connected components of a link table that no single machine could hold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.llm.storage import stored


def smallest_reachable(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links as stars around the smallest node of each group: (other nodes, smallest node)."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[:len(left)], ends[len(left):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while (new != new[new]).any():
            new = new[new]
        if (new == root).all():
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        node, component = smallest_reachable(batch.column(0).to_numpy(), batch.column(1).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), pa.array(component, pa.int64())],
                                         names=["node", "component"])


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one component, and no component belongs to another."""
    roles = edges.select(F.col("node").alias("id"), F.lit(1).alias("inner")) \
        .union(edges.select("component", F.lit(0)).distinct())
    return roles.groupBy("id").agg(F.sum("inner").alias("inner"), F.count("*").alias("n")) \
        .where("inner > 1 or (inner = 1 and n > 1)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that links to a smaller one, however far away.

    ``links`` has two whole-number columns; the component is the smallest node
    that links reach. Nodes that are not returned are their own component.
    Links with a null end, links to oneself and repeated links change nothing.

    Links turn into stars in two steps that repeat until only stars are left: larger
    neighbours of a node, then smaller ones, are tied to the smallest neighbour.
    Both are sums by node joined back, so a node with very many links is split
    like any skewed join, and each round is written to the shared folder.
    """
    a, b = links.columns
    pairs = links.where(F.col(a) != F.col(b)).select(F.col(a).cast("long"), F.col(b).cast("long"))
    edges = stored(pairs.mapInArrow(_thin, "node long, component long").distinct(), "links")
    while not _settled(edges):
        both = edges.union(edges.select("component", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        larger = both.where("other > node").join(least, "node") \
            .select(F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct()
        lowest = larger.groupBy("node").agg(F.min("other").alias("component"))
        smaller = larger.join(lowest, "node").where("other != component").select(F.col("other").alias("node"), "component")
        edges = stored(smaller.union(lowest).distinct(), "links")
    return edges
