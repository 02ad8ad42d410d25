"""Groups of documents whose word shingles nearly agree.

Each document's set of shingles gets a SetSketch: per register, the smallest of
one exponential value per shingle, kept as its exponent to a base close to one.
Sketches of parts of a document merge by the larger register. Bands of equal
registers find candidates, a likelihood over all registers estimates how
similar they are, and full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procura.llm.components import components
from procura.llm.storage import stored
from procura.llm.words import in_steps, split_words, window_hashes, word_hashes

REGISTERS, BAND = 128, 4
# Documents of one side that a task compares at once.
BLOCK = 500
BASE, RATE, TOP = 1.001, 20.0, 65_534
# Two documents at the threshold share no band with a chance of (1 - 0.75**4)**32 = 5e-6.
_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS = _random.integers(0, 1 << 63, REGISTERS, np.uint64)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Distinct shingle hashes of each text, sorted; a shorter text is one shingle, an empty one has none."""
    words = split_words(pc.ascii_lower(texts))
    hashes, starts = word_hashes(words), words.starts
    places, keys = window_hashes(hashes, starts, size)
    cuts = np.searchsorted(places, starts).tolist()
    out = []
    for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
        short = hashes[starts[n]:starts[n + 1]] if a == b else ()
        if len(short):  # its length sets it apart from full shingles
            keys_of_text = window_hashes(short, np.array([0, len(short)]), len(short))[1] + np.uint64(len(short))
        else:
            keys_of_text = keys[a:b]
        out.append(np.unique(keys_of_text))
    return out


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch of a set of hashes; the sketch of a union is the larger of both in each register."""
    least = np.full(REGISTERS, ~np.uint64(0))
    for start in range(0, len(shingles), 512):
        mixed = shingles[start:start + 512, None] ^ _MASKS
        mixed *= _FACTORS
        mixed ^= mixed >> np.uint64(32)
        mixed *= _FACTORS
        np.minimum(least, mixed.min(axis=0), out=least)
    value = -np.log1p(-(least.astype(float) + 1) / 2.0**64.000001) / RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(BASE)), 0, TOP + 1).astype("<u2")


def estimate(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs, from how often either register is larger or both are equal."""
    more, less = (left > right).sum(axis=1)[:, None], (left < right).sum(axis=1)[:, None]
    u = (n_left / (n_left + n_right))[:, None]
    v = 1 - u
    similar = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)

    def chance(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE), 1e-12, 1)

    larger, smaller = chance(u - v * similar), chance(v - u * similar)
    likely = more * np.log(larger) + less * np.log(smaller) \
        + (left.shape[1] - more - less) * np.log(np.clip(1 - larger - smaller, 1e-12, 1))
    return np.take_along_axis(similar, likely.argmax(axis=1)[:, None], 1)[:, 0]


def sketches(docs: DataFrame, size: int = 5) -> DataFrame:
    """``(doc_id, n_shingles, set_a, set_b, sketch)``; equal sets have equal ``set_a`` and ``set_b``."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_steps(batches):
            sets = shingle_sets(batch.column("text"), size)
            mixed = [s ^ (s >> np.uint64(29)) for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                pa.array(np.array([(m * m * _FACTORS[0]).sum(dtype=np.uint64) for m in mixed], np.uint64).view(np.int64)),
                pa.array([registers(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                names=["doc_id", "n_shingles", "set_a", "set_b", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sketch, "doc_id long, n_shingles long, set_a long, set_b long, sketch binary")


def _likely(pairs: DataFrame, sketched: DataFrame, least: float) -> DataFrame:
    """Pairs whose estimated similarity is at least ``least``."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, REGISTERS)
                               for c in ("sketch_a", "sketch_b"))
                similar = estimate(left, right, *(batch.column(c).to_numpy().astype(float) for c in ("n_a", "n_b")))
                yield batch.select(["a", "b"]).filter(pa.array(similar >= least))

    def end(name: str) -> DataFrame:
        return sketched.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                               F.col("sketch").alias(f"sketch_{name}"))

    return pairs.join(end("a"), "a").join(end("b"), "b") \
        .select("a", "b", "n_a", "n_b", "sketch_a", "sketch_b").mapInArrow(keep, "a long, b long")


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_steps(batches, "text_b"):
            both = zip(shingle_sets(batch.column("text_a"), size), shingle_sets(batch.column("text_b"), size))
            shared = [(len(np.intersect1d(x, y, assume_unique=True)), len(x) + len(y)) for x, y in both]
            yield batch.select(["a", "b"]).filter(pa.array([100 * s >= percent * (n - s) for s, n in shared]))

    first, second = (texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}")) for x in ("a", "b"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b") \
        .mapInArrow(confirm, "a long, b long")


def _still_apart(grouped: DataFrame) -> DataFrame:
    """Rows ``(bucket, doc_id, in_group)`` of buckets that hold several groups, with the smallest of these as ``low``."""
    mixed = grouped.groupBy("bucket").agg(F.min("in_group").alias("low"), F.max("in_group").alias("high")).where("low < high")
    return grouped.join(mixed.select("bucket", "low"), "bucket")


def by_first_shingles(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``(bucket, doc_id, in_group)``: members of different groups that are similar enough share a bucket.

    In any common order of shingles, two similar sets share one of their first
    ones: of 100 shingles at 75 percent, one of the first 26. Shingles that only one
    group has come first and need no bucket, then rare ones. So a line that very
    many texts share brings together only texts with little else.
    """
    def list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_steps(batches):
            sets = shingle_sets(batch.column("text"), size)
            counts = np.array([len(s) for s in sets])
            rows = np.repeat(np.arange(len(sets)), counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows)), batch.column("in_group").take(pa.array(rows)),
                 pa.array(counts[rows]), pa.array(np.concatenate(sets).view(np.int64))],
                names=["doc_id", "in_group", "n", "bucket"])

    listed = stored(members.join(texts.select("doc_id", "text"), "doc_id").mapInArrow(
        list_shingles, "doc_id long, in_group long, n long, bucket long"), "shingles")
    common = listed.groupBy("bucket").agg(F.min("in_group").alias("low"), F.max("in_group").alias("high"),
                                          F.count("*").alias("texts")).where("low < high").select("bucket", "texts")
    of_text = Window.partitionBy("doc_id")
    ranked = listed.join(common, "bucket").select(
        "bucket", "doc_id", "in_group", "n", F.count("*").over(of_text).alias("n_common"),
        F.row_number().over(of_text.orderBy("texts", "bucket")).alias("rank"))
    first = F.floor(F.col("n") * (100 - percent) / 100) + 1
    return ranked.where(F.col("n") - F.col("n_common") + F.col("rank") <= first).select("bucket", "doc_id", "in_group")


def _links_between_groups(crowded: DataFrame, groups: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between members of shared buckets that are still in different groups.

    Sharing a frequent line is enough to meet in a bucket, so members are first
    dealt anew by the shingles that they would have to share. Groups that still
    meet form a neighbourhood. Members outside its largest group are compared with
    all others of other groups, in blocks: a task sees at most ``BLOCK`` documents of
    either side and returns links, not pairs. Two groups are done once they are linked.
    """
    grouped = crowded.select("bucket", F.col("b").alias("doc_id")) \
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("in_group"))
    apart = stored(_still_apart(grouped), "apart")
    apart = by_first_shingles(apart.select("doc_id", "in_group").distinct(), texts, size, percent)
    apart = stored(_still_apart(apart), "apart")
    near = components(apart.select("in_group", "low").distinct()).withColumnRenamed("node", "in_group")
    members = apart.select("doc_id", "in_group").distinct().join(near, "in_group", "left") \
        .select("doc_id", "in_group", F.coalesce("component", "in_group").alias("near"))
    members = stored(members, "neighbourhoods")
    sizes = members.groupBy("near", "in_group").count().groupBy("near").agg(
        F.max_by("in_group", F.struct("count", "in_group")).alias("largest"), F.sum("count").alias("all"),
        F.max("count").alias("most"))
    sizes = sizes.select("near", "largest", F.ceil(F.col("all") / BLOCK).alias("blocks"),
                         F.ceil((F.col("all") - F.col("most")) / BLOCK).alias("outer_blocks"))
    placed = members.join(sizes, "near").withColumn("outer", F.col("in_group") != F.col("largest")) \
        .join(texts.select("doc_id", "text"), "doc_id")

    def dealt(rows: DataFrame, outer: bool) -> DataFrame:
        """Each row in its own block of one side, for every block of the other."""
        own, other = ("outer_blocks", "blocks") if outer else ("blocks", "outer_blocks")
        return rows.select("near", "doc_id", "in_group", F.lit(outer).alias("outer"), "text",
                           F.pmod(F.xxhash64("doc_id"), own).alias("own"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias("other")) \
            .withColumns({"block": F.col("other" if outer else "own"), "outer_block": F.col("own" if outer else "other")}) \
            .drop("own", "other")

    def compare(table: pa.Table) -> pa.Table:
        ids, group, outer = (table.column(c).to_numpy() for c in ("doc_id", "in_group", "outer"))
        sets = shingle_sets(table.column("text").combine_chunks(), size)
        ends = np.cumsum([0, *map(len, sets)])
        names, codes = np.unique(np.concatenate(sets), return_inverse=True)
        counts, group, found = np.diff(ends), group.copy(), []
        for n in np.flatnonzero(outer).tolist():
            own = np.zeros(len(names), bool)
            own[codes[ends[n]:ends[n + 1]]] = True
            shared = np.diff(np.concatenate([[0], np.cumsum(own[codes])])[ends])
            alike = np.flatnonzero(~outer & (group != group[n]) & (shared > 0)
                                   & (100 * shared >= percent * (counts + counts[n] - shared)))
            linked, firsts = np.unique(group[alike], return_index=True)
            found += [(ids[n], ids[m]) for m in alike[firsts].tolist()]
            group[np.isin(group, linked)] = group[n]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    both = dealt(placed, False).union(dealt(placed.where("outer"), True))
    return both.groupBy("near", "block", "outer_block").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 75, size: int = 5) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``: groups of documents linked by similar shingle sets.

    Two documents are linked if their distinct ``size``-word shingles have a
    Jaccard similarity of at least ``percent`` hundredths. ``component_id`` is
    the smallest id that links reach, and that document is kept. Null, empty and
    blank texts link with nothing. Rows with a null id are returned as their own
    group and kept; repeated rows belong together.

    Equal sets become one class first. In each bucket of a band, all members
    are compared with the smallest, so a large group of copies costs a
    comparison per member and band. Members that this leaves in different groups
    are then compared in blocks.
    """
    sketched = stored(sketches(docs, size), "sketches")
    of_set = ["n_shingles", "set_a", "set_b"]
    classes = sketched.where("n_shingles > 0 and doc_id is not null").groupBy(*of_set).agg(
        F.min("doc_id").alias("class"))
    members = stored(sketched.drop("sketch").join(classes, of_set, "left"), "classes")
    distinct = sketched.join(classes.select(F.col("class").alias("doc_id")), "doc_id", "left_semi") \
        .dropDuplicates(["doc_id"]).select("doc_id", "n_shingles", "sketch")
    distinct = stored(distinct, "distinct-sketches")

    bands = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), lambda i: F.xxhash64(
        i, F.substring(F.col("sketch"), i * 2 * BAND + 1, F.lit(2 * BAND))))
    banded = distinct.select("doc_id", F.explode(bands).alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    crowded = stored(banded.join(shared, "bucket").withColumnRenamed("doc_id", "b"), "buckets")

    least = percent / 100 - 5 * (percent / 100 * (1 - percent / 100) / REGISTERS) ** 0.5
    pairs = stored(_likely(crowded.where("a != b").select("a", "b").distinct(), distinct, least), "pairs")
    likely = crowded.select(F.col("b").alias("doc_id")).distinct()
    texts = stored(docs.select(F.col("doc_id").cast("long"), "text").join(likely, "doc_id", "left_semi")
                   .dropDuplicates(["doc_id"]), "texts")
    links = stored(_confirmed(pairs, texts, size, percent), "confirmed")
    groups = components(links)

    more = stored(_links_between_groups(crowded, groups, texts, size, percent), "confirmed")
    groups = components(links.union(more))

    return members.join(groups.withColumnRenamed("node", "class"), "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "class", "doc_id").alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
