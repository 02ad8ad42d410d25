"""Packing documents into fixed-length training sequences by best fit over lengths.

Best fit only looks at lengths, and there are no more lengths than a sequence
has places. So the histogram of lengths is planned, not the documents: the plan
says which places the first, second, ... document of a length takes, and each
document finds its own by its rank within its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procura.llm.word_bpe import text_encoder
from procura.llm.words import in_steps

PLAN_SCHEMA = ("length long, first_rank long, end_rank long, first_sequence long, per_sequence long, "
               "first_offset long")
# Rows of one length that one task ranks.
ROWS_PER_RANKING = 200_000


def token_pieces(docs: DataFrame, definition: str, capacity: int, end_id: int) -> DataFrame:
    """Documents as token sequences of at most ``capacity``: ``(doc_id, piece, start, length, token_ids)``.

    Each document is its token ids and ``end_id``. Only longer ones are cut,
    into full pieces and a last one that may be shorter. A null text counts as
    empty, so it is one piece that holds ``end_id`` alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(shared.value, True)
        for batch in in_steps(batches):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"))):
                ids += end
                rows += [(doc_id, piece, at // 4, len(part) // 4, part) for piece, at in
                         enumerate(range(0, len(ids), 4 * capacity)) for part in [ids[at:at + 4 * capacity]]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in
                 zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                names=["doc_id", "piece", "start", "length", "token_ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, token_ids binary")


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit, longest first, over a histogram of lengths; rows as in ``PLAN_SCHEMA``.

    Sequences that are filled alike are one group, so the work depends on the
    number of lengths and not on the number of documents.
    """
    plan, sequences = [], 0
    open_groups: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by free places: first, number
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]

        def take(first: int, number: int, free: int) -> None:
            """Put documents into ``number`` sequences with ``free`` places each, as many as fit or are left."""
            nonlocal rank, left
            while number and left:
                each = min(free // length, left)
                filled = min(number, left // each)
                plan.append((length, rank, rank + filled * each, first, each, capacity - free))
                open_groups[free - each * length].append((first, filled))
                rank, left = rank + filled * each, left - filled * each
                first, number = first + filled, number - filled
            if number:
                open_groups[free].append((first, number))

        for free in range(length, capacity + 1):
            if not left:
                break
            groups, open_groups[free] = open_groups[free], []
            for first, number in groups:
                take(first, number, free)
        if left:
            needed = -(-left // (capacity // length))
            take(sequences, needed, capacity)
            sequences += needed
    return plan


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id``, ``piece`` and ``length``.

    ``pieces`` is read several times, so it should be a stored table. Sequences
    have no gaps and no overlaps. The histogram that the driver collects has at
    most ``capacity`` rows. Ranks within a frequent length are counted in parts,
    so that no task sees all of its rows. A piece without a length between 1 and
    ``capacity`` gets no place (null); repeated rows get a place each; an empty
    table stays empty; further columns are kept, except older ones of the two names.
    """
    spark = pieces.sparkSession
    fits = F.col("length").between(1, capacity)
    counts = {r.length: r["count"] for r in pieces.where(fits).groupBy("length").count().collect()}
    plan = spark.createDataFrame(plan_sequences(counts, capacity), PLAN_SCHEMA).withColumnRenamed("length", "of_length")
    parts = spark.createDataFrame([(n, -(-c // ROWS_PER_RANKING)) for n, c in counts.items()],
                                  "length long, parts long")

    # Whole rows travel in one column, so theirs can have any names.
    kept = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    rows = pieces.select("doc_id", "piece", "length", F.struct(*[pieces[c] for c in kept]).alias("row"))
    keyed = rows.join(F.broadcast(parts), "length", "left").withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "piece"), F.col("parts")))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = keyed.where(fits).groupBy("length", "part").count().select(
        F.col("length").alias("of_length"), F.col("part").alias("of_part"),
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("rank_before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece"))
    ranked = keyed.withColumn("rank_in_part", within)
    ranked = ranked.join(firsts, (ranked.length == firsts.of_length) & (ranked.part == firsts.of_part), "left")
    ranked = ranked.withColumn("rank", F.col("rank_before") + F.col("rank_in_part") - 1).drop("of_length")
    placed = ranked.join(F.broadcast(plan), (ranked.length == plan.of_length) & (F.col("rank") >= F.col("first_rank"))
                         & (F.col("rank") < F.col("end_rank")), "left")
    place = F.col("rank") - F.col("first_rank")
    return placed.select(
        "row.*",
        (F.col("first_sequence") + F.floor(place / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + place % F.col("per_sequence") * F.col("length")).alias("offset"))
