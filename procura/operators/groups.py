"""Grouping rows that share keys, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.session import checkpoint_dir


def groups_by_shared_keys(nodes: DataFrame, keys: DataFrame) -> DataFrame:
    """``(node, group)``: nodes that share a key belong together, and so do those that others connect.

    ``nodes`` has one column, ``node``; ``keys`` is ``(node, key)`` with any number
    of rows for each node. The group is named by its smallest node. In each round
    a node takes the smallest name that any of its keys knows, so the number of
    rounds is the largest number of keys between two nodes of a group. A key that
    very many nodes share costs a sum for each task and a skewed join, not pairs.
    """
    checkpoint_dir(nodes.sparkSession)
    shared = keys.where("node is not null and key is not null").distinct()
    shared = shared.join(shared.groupBy("key").count().where("count > 1").select("key"), "key", "left_semi").checkpoint()
    names = shared.select("node", F.col("node").alias("group")).distinct()
    changed = True
    while changed:
        of_key = shared.join(names, "node").groupBy("key").agg(F.min("group").alias("group"))
        of_node = shared.join(of_key, "key").groupBy("node").agg(F.min("group").alias("least"))
        moved = names.join(of_node, "node").select("node", F.col("least").alias("group"), (F.col("least") < F.col("group")).alias("moved"))
        moved = moved.checkpoint()
        changed = not moved.where("moved").isEmpty()
        names = moved.drop("moved")
    return nodes.distinct().join(names, "node", "left").select("node", F.coalesce("group", "node").alias("group"))
