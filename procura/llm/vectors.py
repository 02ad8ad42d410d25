"""Near-duplicate vectors: cells of a spherical k-means, and blocked products inside each cell."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.llm.components import components, smallest_reachable
from procura.llm.storage import stored

# Vectors that the cells are fitted on, most cells, and most blocks that a cell is split into.
SAMPLE, MOST_CELLS, MOST_BLOCKS = 10_000, 512, 1 << 20
# Bytes of vectors on either side of a task, and numbers in one product. A vector travels once for each block it meets,
# so blocks are as large as memory allows, but small tables make at least FEWEST blocks of LEAST vectors to share the work.
BLOCK_BYTES, PRODUCT, FEWEST, LEAST = 24 << 20, 3_000_000, 6, 2_000


def fit_cells(sample: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Unit centres of a spherical k-means over unit vectors."""
    centres = sample[np.linspace(0, len(sample) - 1, min(cells, len(sample))).astype(int)]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.where(length > 0, length, 1), centres)
    return np.unique(centres, axis=0)


def _units(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in double precision."""
    units = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    return units


def meetings(assigned: DataFrame, block: int) -> DataFrame:
    """Every vector once for each pair of blocks that it takes part in, as ``(vec_id, copies, vector, block, low, high)``.

    ``assigned`` has each vector's ``cell`` and the cells that it ``meets``, its own included. Cells of more than
    ``block`` vectors are split into blocks.
    """
    # At most MOST_CELLS cells, and one for each other size of vector.
    blocks = assigned.groupBy("cell").agg(F.ceil(F.count("*") / block).alias("blocks"))
    own = F.col("cell") * MOST_BLOCKS + F.pmod(F.xxhash64("vec_id"), "blocks")
    placed = assigned.join(F.broadcast(blocks), "cell").select(
        "vec_id", "copies", "vector", own.alias("block"), F.explode("meets").alias("cell"))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return placed.join(F.broadcast(blocks), "cell").withColumn("other", others) \
        .withColumn("other", F.col("cell") * MOST_BLOCKS + F.col("other")) \
        .select("vec_id", "copies", "vector", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def similar_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for ``(vec_id, embedding)``.

    Two vectors are linked if their cosine is at least ``least``. ``n_links``
    counts the others that a vector is linked with, ``component_id`` is the
    smallest id that links reach, and that vector is kept. No link is lost at a
    border between cells: a vector also meets each cell that a neighbour could
    lie in. With centres c and d, a vector x of c's cell meets d's if
    ``x.c - x.d <= chord * |c - d|``, where ``chord`` is the longest distance of
    linked unit vectors. Each pair of cells, or of blocks of large ones, is one
    task, so two vectors are compared once at most.

    Vectors that are null, empty or zero, or hold null or non-finite numbers,
    link with nothing, nor do vectors of different sizes. Equal vectors are
    compared once. Cells are fitted on at most ``SAMPLE`` vectors; all vectors
    are assigned and compared.
    """
    spark = vectors.sparkSession
    numbers = F.transform(F.col("embedding"), lambda x: x.cast("double"))
    own = vectors.select(F.col("vec_id").cast("long"), numbers.alias("embedding"))
    endless = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = own.where(F.col("vec_id").isNotNull() & ~endless & F.exists("embedding", lambda x: x != 0))
    classes = stored(usable.groupBy("embedding").agg(F.min("vec_id").alias("class"), F.count("*").alias("copies")), "vectors")

    drawn = classes.orderBy(F.xxhash64("class"), "class").limit(SAMPLE).select("embedding").toPandas()["embedding"]
    sizes = drawn.map(len)
    size = int(sizes.mode().iloc[0]) if len(drawn) else 1
    sample = np.array(drawn[sizes == size].tolist()).reshape(-1, size)
    sample = _units(sample)
    number = classes.count()
    block = int(max(1, min(BLOCK_BYTES // (8 * size), max(LEAST, number // FEWEST))))
    cells = int(np.clip(number // block, 1, MOST_CELLS))
    centres = spark.sparkContext.broadcast(fit_cells(sample, cells) if len(sample) else np.ones((1, 1)))
    chord = (2 - 2 * least) ** 0.5 + 1e-9
    # Vectors travel in the precision that they came in.
    kind = "<f4" if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else "<f8"

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        middle = centres.value
        apart = np.linalg.norm(middle[:, None] - middle[None], axis=2)
        for batch in batches:
            rows = []
            lists, ids, copies = (batch.column(c).to_pylist() for c in ("embedding", "class", "copies"))
            for values, vec_id, n in zip(lists, ids, copies):
                vector = np.array([values])
                unit, sent = _units(vector)[0], vector.astype(kind).tobytes()
                if len(unit) != middle.shape[1]:
                    rows.append((-len(unit), [-len(unit)], vec_id, n, sent))
                    continue
                near = middle @ unit
                home = int(near.argmax())
                rows.append((home, np.flatnonzero(near[home] - near <= chord * apart[home]).tolist(), vec_id, n, sent))
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)

    names = ["cell", "meets", "vec_id", "copies", "vector"]
    schema = pa.schema(list(zip(names, (pa.int64(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.binary()))))
    assigned = stored(classes.mapInArrow(assign, "cell long, meets array<long>, vec_id long, copies long, vector binary"), "cells")
    met = meetings(assigned, block)

    def compare(table: pa.Table) -> pa.Table:
        units = _units(np.frombuffer(b"".join(table.column("vector").to_pylist()), kind).reshape(table.num_rows, -1))
        ids, copies, block = (table.column(c).to_numpy() for c in ("vec_id", "copies", "block"))
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        first, second = np.flatnonzero(block == low), np.flatnonzero(block == high)
        others, counts, links = units[second].T, np.zeros(len(ids), np.int64), []
        # Single precision, twice as fast, finds the vectors that may have links; double precision decides.
        single, single_others = units[first].astype(np.float32), others.astype(np.float32)
        likely = least - 1.2e-7 * (units.shape[1] + 2)
        step = max(1, PRODUCT // max(1, len(second)))
        for start in range(0, len(first) if len(second) else 0, step):
            some = first[start:start + step]
            if low != high:  # within a block, all are near themselves
                some = some[(single[start:start + step] @ single_others).max(axis=1) >= likely]
            a, b = np.nonzero(units[some] @ others >= least)
            a, b = some[a], second[b]
            if low == high:
                a, b = a[a < b], b[a < b]
            np.add.at(counts, a, copies[b])
            np.add.at(counts, b, copies[a])
            links.append(smallest_reachable(ids[a], ids[b]))
        ends = [np.concatenate([ids[:0], *side]) for side in zip(*links)] or [ids[:0], ids[:0]]
        node, smallest = smallest_reachable(*ends)
        root = dict(zip(node.tolist(), smallest.tolist()))
        found = np.flatnonzero(counts)
        return pa.table({"class": ids[found], "links": counts[found],
                         "root": pa.array([root.get(i, i) for i in ids[found].tolist()], pa.int64())})

    linked = stored(met.groupBy("low", "high").applyInArrow(compare, "class long, links long, root long"), "links")
    counts = linked.groupBy("class").agg(F.sum("links").alias("links"))
    groups = components(linked.select("class", "root")).withColumnRenamed("node", "class")
    known = classes.join(counts, "class", "left").join(groups, "class", "left")
    found = own.join(known, "embedding", "left")
    return found.select(
        "vec_id", F.coalesce(F.col("links") + F.col("copies") - 1, F.col("copies") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("component", "class", "vec_id").alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
