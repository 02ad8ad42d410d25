"""Following reference chains between rows of one table (payee links, parent items)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.session import checkpoint_dir


def _walk_to_stops(hops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Follow ``(node, to, steps, done)`` until every walk is done or goes in circles.

    Each round lets a walk take all the steps that the walk from its present node
    has taken, so the distance doubles and a chain of ``n`` links needs
    ``log2(n)`` rounds. Returns finished walks and those that never end; the
    ``to`` of the latter lies on a circle.
    """
    hops = hops.checkpoint()
    finished, going = [hops.where("done")], hops.where("not done")
    before = None
    while (left := (going.count(), going.select("to").distinct().count())) != before and left[0]:
        before = left
        ahead = reduce(DataFrame.union, [*finished, going]).select(
            F.col("node").alias("to"), F.col("to").alias("then"), F.col("steps").alias("more"), F.col("done").alias("ends"))
        moved = going.join(ahead, "to").select(
            "node", F.col("then").alias("to"), (F.col("steps") + F.col("more")).alias("steps"), F.col("ends").alias("done"))
        moved = moved.checkpoint()
        finished.append(moved.where("done"))
        going = moved.where("not done")
    return reduce(DataFrame.union, finished), going


def _walks_into_circles(links: DataFrame, going: DataFrame) -> DataFrame:
    """Last new node and steps of walks that end in a circle: ``(node, to, steps)``."""
    on_circle = going.select(F.col("to").alias("node")).distinct()
    ring = links.join(on_circle, "node").select("node", "to", F.col("node").alias("least")).checkpoint()
    labels, changed = ring, True
    while changed:  # the smallest node names a circle; again the distance doubles
        ahead = labels.select(F.col("node").alias("to"), F.col("to").alias("then"), F.col("least").alias("other"))
        labels = labels.join(ahead, "to").select(
            "node", F.col("then").alias("to"), F.least("least", "other").alias("least"), (F.col("other") < F.col("least")).alias("changed"))
        labels = labels.checkpoint()
        changed = not labels.where("changed").isEmpty()
        labels = labels.drop("changed")
    sizes = labels.groupBy("least").agg(F.count("*").alias("size"))
    # Who comes into a circle at a node has last seen the node before it when all others are visited.
    seen_last = ring.select(F.col("to").alias("entry"), F.col("node").alias("last"))
    around = labels.select(F.col("node").alias("entry"), "least").join(sizes, "least").join(seen_last, "entry")

    starts = links.join(going.select("node"), "node", "left_semi").join(
        on_circle.withColumn("arrived", F.lit(True)), "node", "left")
    arrived = F.coalesce("arrived", F.lit(False))
    entries, _ = _walk_to_stops(starts.select(
        "node", F.when(arrived, F.col("node")).otherwise(F.col("to")).alias("to"),
        F.when(arrived, 0).otherwise(1).cast("long").alias("steps"), arrived.alias("done")))
    return entries.withColumnRenamed("to", "entry").join(around, "entry").select(
        "node", F.col("last").alias("to"), (F.col("steps") + F.col("size") - 1).alias("steps"))


def walk_links(nodes: DataFrame, key: Sequence[str], ref: Sequence[str],
               start_filter: Column | None = None) -> DataFrame:
    """Walk from every node along its reference until the chain ends.

    ``nodes`` has one row per node key; ``ref`` names columns holding the key
    of the next node (a null part means "no reference"). From each start node
    the walk moves to the referenced node while it exists and has not been
    visited yet. The result has, per start node, its key columns, ``end_<k>``
    for the last existing node reached, ``steps`` (links followed),
    ``broken`` (stopped at a reference to a missing node) and ``cyclic``
    (stopped at a node already visited).

    Only nodes a walk can visit enter the link table: the start nodes and
    the nodes some other node references. Distances double from round to round,
    and each round is checkpointed to the shared checkpoint folder.
    """
    checkpoint_dir(nodes.sparkSession)
    key, ref = list(key), list(ref)
    has_ref = reduce(lambda a, b: a & b, [F.col(r).isNotNull() for r in ref])

    starts = nodes if start_filter is None else nodes.filter(start_filter)
    if start_filter is not None:
        referenced = nodes.filter(has_ref).select(*[F.col(r).alias(k) for r, k in zip(ref, key)]).distinct()
        nodes = starts.unionByName(nodes.join(referenced, key, "left_semi")).distinct()

    def as_node(columns: Sequence[str]) -> Column:
        return F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(columns)])

    rows = nodes.select(as_node(key).alias("node"), F.when(has_ref, as_node(ref)).alias("to")).checkpoint()
    existing = rows.select(F.col("node").alias("to"), F.lit(True).alias("exists"))
    rows = rows.join(existing, "to", "left").select(
        "node", F.col("to").isNotNull().alias("refers"), F.when(F.col("exists"), F.col("to")).alias("to")).checkpoint()
    links, ends = rows.where("to is not null").select("node", "to"), rows.where("to is null")
    hops = links.select("node", "to", F.lit(1).cast("long").alias("steps"), F.lit(False).alias("done")).union(
        ends.select("node", "node", F.lit(0).cast("long"), F.lit(True)))
    finished, going = _walk_to_stops(hops)
    broken = ends.where("refers").select(F.col("node").alias("to"), F.lit(True).alias("broken"))
    walked = finished.join(broken, "to", "left").select(
        "node", "to", "steps", F.coalesce("broken", F.lit(False)).alias("broken"), F.lit(False).alias("cyclic"))
    if not going.isEmpty():
        walked = walked.union(_walks_into_circles(links, going).select("*", F.lit(False), F.lit(True)))
    if start_filter is not None:
        walked = walked.join(starts.select(as_node(key).alias("node")), "node", "left_semi")
    return walked.select(
        *[F.col(f"node.k{i}").alias(k) for i, k in enumerate(key)],
        *[F.col(f"to.k{i}").alias(f"end_{k}") for i, k in enumerate(key)],
        F.col("steps").cast("int").alias("steps"), "broken", "cyclic")
