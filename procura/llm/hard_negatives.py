"""Hard negatives: for each anchor and its positives, close vectors that carry another label.

Scores are exact inner products of whole numbers, found by table look-up. The
eight components of a group are cut into bit planes, so each plane is one byte of
a candidate. For an anchor, all 256 subset sums of its own eight components are
known beforehand; a byte picks one, and planes are added up with a shift.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procura.llm.storage import stored

SCALE, GROUP = 256, 8
# Components beyond this could give scores that do not fit a 64-bit number.
LARGEST = 2**20
# Candidates and anchors that meet in one task, and anchors whose tables stand in memory together.
CANDIDATES, ANCHORS, TABLES = 16_384, 4_096, 64


def pack_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Bits of whole numbers in two's complement: ``[plane, group of eight, row]`` holds one byte."""
    padded = np.pad(values, ((0, 0), (0, -values.shape[1] % GROUP)))
    return np.stack([np.packbits((padded >> plane & 1).astype(bool), axis=1).T for plane in range(planes)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums of every subset of each group of eight components: ``[group, byte, anchor]``."""
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % GROUP)))
    groups = padded.reshape(len(anchors), -1, GROUP)
    sums = np.zeros((groups.shape[1], 1 << GROUP, len(anchors)), np.int64)
    for place in range(GROUP):
        bit = 1 << (GROUP - 1 - place)
        for byte in range(0, 1 << GROUP, 2 * bit):
            sums[:, byte + bit:byte + 2 * bit] = sums[:, byte:byte + bit] + groups[:, :, place].T[:, None, :]
    return sums


def scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Exact inner products ``[candidate, anchor]`` of packed candidates with anchors given by their subset sums."""
    total = np.zeros((planes.shape[2], sums.shape[2]), np.int64)
    for at in range(len(planes) - 1, -1, -1):
        plane = sums[0][planes[at, 0]]
        for group in range(1, len(sums)):
            plane += sums[group][planes[at, group]]
        if at == len(planes) - 1:  # the sign
            np.negative(plane, out=plane)
        total += total
        total += plane
    return total


def best(score: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` largest scores, larger first, and of equal ones the smallest ids."""
    if len(score) > n:
        places = np.flatnonzero(score >= np.partition(score, len(score) - n)[len(score) - n])
    else:
        places = np.arange(len(score))
    return places[np.lexsort((ids[places], -score[places]))[:n]]


def _whole_numbers(vectors: DataFrame) -> DataFrame:
    """``(vec_id, label, numbers)`` of the rows that take part, each once."""
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    usable = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where("vec_id is not null and label is not null and embedding is not null").where(usable)
    fits = ~F.exists("numbers", lambda x: F.abs(x) > LARGEST)
    return rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), numbers.alias("numbers")).where(fits).distinct()


def _met(rows: DataFrame, anchors: DataFrame, planes: int, width: int, counts: tuple[int, int], n: int, negative: bool) -> DataFrame:
    """Best candidates of each task for each anchor (same label), or for each of its positives (another label)."""
    candidate_blocks, anchor_blocks = (-(-count // most) for count, most in zip(counts, (CANDIDATES, ANCHORS)))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1)))) \
            .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(others, 1) - 1).cast("long"))))

    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        out = np.zeros((len(column), width), np.int64)
        flat = column.combine_chunks()
        sizes = flat.value_lengths().to_numpy()
        out[np.arange(width) < sizes[:, None]] = flat.flatten().to_numpy()
        return out

    def meet(candidates: pa.Table, these: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int, int, int]] = []
        ids, labels = (candidates.column(c).to_numpy() for c in ("vec_id", "label"))
        packed = pack_planes(matrix(candidates.column("numbers")), planes)
        anchor_ids, anchor_labels = (these.column(c).to_numpy() for c in ("vec_id", "label"))
        numbers = matrix(these.column("numbers"))
        positives = these.column("positives").to_pylist() if negative else None
        for label in np.unique(anchor_labels) if len(ids) else ():
            left = np.flatnonzero((labels != label) if negative else (labels == label))
            side, of_label = np.ascontiguousarray(packed[:, :, left]), np.flatnonzero(anchor_labels == label)
            for start in range(0, len(of_label), TABLES):
                part = of_label[start:start + TABLES]
                table = scores(side, subset_sums(numbers[part]))
                for score, anchor in zip(np.ascontiguousarray(table.T), part.tolist()):
                    own = int(anchor_ids[anchor])
                    if not negative:
                        other = np.flatnonzero(ids[left] != own)
                        for place in other[best(score[other], ids[left][other], n)].tolist():
                            found.append((own, int(ids[left][place]), int(score[place]), 0, 0))
                        continue
                    for positive in positives[anchor]:
                        least, most = 50 * positive["score"], 95 * positive["score"]
                        fits = np.flatnonzero((100 * score >= least) & (100 * score <= most))
                        for place in fits[best(score[fits], ids[left][fits], n)].tolist():
                            found.append((own, positive["id"], positive["score"], int(ids[left][place]), int(score[place])))
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        return pa.table({name: pa.array([row[i] for row in found], pa.int64()) for i, name in enumerate(names)})

    left = dealt(rows, "block", candidate_blocks, "anchor_block", anchor_blocks)
    right = dealt(anchors, "anchor_block", anchor_blocks, "block", candidate_blocks)
    return left.groupBy("block", "anchor_block").cogroup(right.groupBy("block", "anchor_block")).applyInArrow(
        meet, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")


def _first(rows: DataFrame, keys: list[str], score: str, ids: str, n: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), F.col(ids))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, n_positives: int = 5, n_negatives: int = 3) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors`` is ``(vec_id, label, embedding)``; ``anchors`` holds the ``vec_id``
    of those to find negatives for. Components become ``floor(256 * x)``, and a
    score is the inner product of these. An anchor's positives are the best of
    its label, other than itself. Its negatives are, for each positive, the best
    of another label that score from 50 to 95 hundredths of that positive. Equal
    scores go by ``vec_id``.

    Rows with a null id, label or vector, a null or non-finite component or one
    beyond 4096 take no part. Repeated rows count once, and missing components of
    a shorter vector as zero. Every candidate meets every anchor in some task, so
    nothing is missed; tasks hold blocks of either side.
    """
    rows = stored(_whole_numbers(vectors.select("vec_id", "label", "embedding")), "vectors")
    chosen = stored(rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi"), "anchors")
    size = rows.select(F.count("*"), F.max(F.size("numbers")), F.max(F.array_max(F.transform("numbers", F.abs)))).first()
    counts, width, planes = (size[0], chosen.count()), max(size[1] or 1, 1), int(size[2] or 0).bit_length() + 1

    near = _met(rows, chosen, planes, width, counts, n_positives, False).select("anchor_id", "positive_id", "positive_score")
    positives = stored(_first(near, ["anchor_id"], "positive_score", "positive_id", n_positives), "positives")
    listed = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    far = _met(rows, chosen.join(listed, "vec_id"), planes, width, counts, n_negatives, True)
    return _first(far, ["anchor_id", "positive_id"], "negative_score", "negative_id", n_negatives) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
