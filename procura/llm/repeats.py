"""Removing passages that an earlier document already holds.

Every place of a document where ``size`` words begin is a suffix of the corpus.
A suffix tree of all of them has a deep inner node wherever at least ``size``
words repeat. The tree is never built as one: suffixes are dealt out by a
prefix of their key, long enough that each group fits in memory, and each group
finds its own deep nodes. Runs of such places are the maximal repeats.

The key of a suffix is a 64-bit fingerprint of its first ``size`` words, which
is as deep as a removal has to look. Keys travel packed, once per batch of
documents, and only keys that an earlier document also has travel back.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from procura.llm.words import Words, free_memory, split_words, window_hashes, word_hashes

# Bytes of text in one batch of documents, and keys in one group of suffixes, at about 6 bytes a word. A Python
# worker needs some 25 times the text of its batch, beside what Spark itself holds on the same machine.
BATCH_BYTES = 4 << 20
GROUP_KEYS = 1_000_000


def _packed(values: np.ndarray) -> bytes:
    """Byte planes: the high bytes of sorted or small numbers then compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpacked(raw: bytes, kind: type = np.uint64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).view(kind).ravel()


class _Batch:
    """Suffix keys of a batch of documents, in order of document id."""

    def __init__(self, table: pa.Table, size: int):
        ids = table.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()
        self.order = np.argsort(ids, kind="stable")
        self.ids = ids[self.order]
        self.words: Words = split_words(table.column("text").take(pa.array(self.order)).combine_chunks())
        self.places, self.keys = window_hashes(word_hashes(self.words), self.words.starts, size)
        self.owners = self.ids[np.searchsorted(self.words.starts, self.places, "right") - 1]
        # The first of equal keys belongs to the smallest document.
        self.distinct, first, self.of_distinct = np.unique(self.keys, return_index=True, return_inverse=True)
        self.first_owner = self.owners[first]


def remove_repeats(docs: DataFrame, size: int = 13) -> DataFrame:
    """``docs`` without words that lie in ``size`` words which also start in a document with a smaller id.

    Adds ``n_words`` and ``n_removed``. A text that loses nothing stays as it
    is; in others, the words left are joined by one blank. Repeats are judged on
    the input, inside and across documents of all sizes. Shorter, empty and null
    texts lose nothing; a null id counts as the largest; rows with equal ids
    are one document to each other; further columns are kept.

    Two different passages are taken for one if their fingerprints agree by
    chance: about one in 10^19 pairs.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = max(1, math.ceil(total / BATCH_BYTES))
    bits = max(0, math.ceil(math.log2(max(1, total / 6 / GROUP_KEYS))))
    columns = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed")]
    dealt = "batch_of_documents"  # a name that no column has
    while dealt in map(str.lower, columns):
        dealt += "_"
    keyed = docs.select(*columns, F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias(dealt))

    def suffixes(table: pa.Table) -> pa.Table:
        free_memory()  # of the group before
        batch = _Batch(table, size)
        group = (batch.distinct >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(batch.distinct), int)
        cuts = np.searchsorted(group, np.arange((1 << bits) + 1))
        spans = [(n, a, b) for n, (a, b) in enumerate(zip(cuts.tolist(), cuts[1:].tolist())) if b > a]
        return pa.table({
            "prefix": pa.array([n for n, _, _ in spans], pa.int64()),
            "batch": pa.array([table.column(dealt)[0].as_py()] * len(spans), pa.int64()),
            "keys": pa.array([_packed(batch.distinct[a:b]) for _, a, b in spans], pa.binary()),
            "owners": pa.array([_packed(batch.first_owner[a:b]) for _, a, b in spans], pa.binary())})

    def deep_nodes(table: pa.Table) -> pa.Table:
        free_memory()
        keys = [_unpacked(raw) for raw in table.column("keys").to_pylist()]
        owners = np.concatenate([_unpacked(raw, np.int64) for raw in table.column("owners").to_pylist()])
        sizes, keys = list(map(len, keys)), np.concatenate(keys)
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        least = np.repeat(np.minimum.reduceat(owners[order], starts), np.diff([*starts, len(keys)]))
        later = np.zeros(len(keys), bool)
        later[order] = owners[order] > least
        cuts = [0, *np.cumsum(sizes).tolist()]
        found = [keys[a:b][later[a:b]] for a, b in zip(cuts, cuts[1:])]
        return pa.table({dealt: table.column("batch"), "keys": pa.array(map(_packed, found), pa.binary())})

    def cut(documents: pa.Table, repeated: pa.Table) -> pa.Table:
        free_memory()
        batch = _Batch(documents, size)
        elsewhere = [_unpacked(raw) for raw in repeated.column("keys").to_pylist()]
        earlier = np.isin(batch.distinct, np.concatenate(elsewhere)) if elsewhere else np.zeros(len(batch.distinct), bool)
        gone = earlier[batch.of_distinct] | (batch.owners > batch.first_owner[batch.of_distinct])
        words, edges = batch.words, np.zeros(len(batch.words.codes) + 1, np.int64)
        np.add.at(edges, batch.places[gone], 1)
        np.add.at(edges, batch.places[gone] + size, -1)
        removed = np.cumsum(edges[:-1]) > 0
        before = np.concatenate([[0], np.cumsum(removed)])[words.starts]
        counts = np.diff(before)
        texts = documents.column("text").take(pa.array(batch.order)).to_pylist()
        vocabulary = words.vocabulary
        for n in np.flatnonzero(counts).tolist():
            a, b = words.starts[n], words.starts[n + 1]
            texts[n] = " ".join([vocabulary[c] for c in words.codes[a:b][~removed[a:b]].tolist()])
        out = documents.select(columns).take(pa.array(batch.order))
        out = out.set_column(columns.index("text"), "text", pa.array(texts, pa.string()))
        return out.append_column("n_words", pa.array(np.diff(words.starts), pa.int64())) \
            .append_column("n_removed", pa.array(counts, pa.int64()))

    schema = StructType([*docs.select(columns).schema, StructField("n_words", LongType()),
                         StructField("n_removed", LongType())])
    by_batch = keyed.groupBy(dealt)
    groups = by_batch.applyInArrow(suffixes, "prefix long, batch long, keys binary, owners binary")
    repeated = groups.groupBy("prefix").applyInArrow(deep_nodes, f"{dealt} long, keys binary")
    return by_batch.cogroup(repeated.groupBy(dealt)).applyInArrow(cut, schema)
