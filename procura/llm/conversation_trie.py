"""What conversations share: a trie of their first turns, with sizes of every subtree.

Conversations are sorted by their turns and cut into shards. A shard writes its
trie as balanced parentheses, one pair for each node, so a subtree is the stretch
from a parenthesis to the one that closes it. Nodes at either edge of a shard may
go on in the next one; these two spines are joined in a further, much smaller
round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.llm.storage import stored

WORD = "[^\\x20\\x09-\\x0D]+"
# Conversations of one shard; so many fit easily into a task.
SHARD = 50_000
# Parentheses whose excess is looked at one by one before whole blocks are.
BLOCK = 64
DIGEST = 16
NOBODY = np.iinfo(np.int64).max

# What a shard knows about each node of a spine, without the nodes further along the spines.
WEIGHTS = ("n_convs", "least", "children", "leaves", "saved")
SPINE_SCHEMA = "path binary, words array<long>, " + ", ".join(f"{w} array<long>" for w in WEIGHTS)
NODE_SCHEMA = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
               "saved_tokens long, ends_sha256 string, node_key binary, parent_key binary")


def excess_tree(opens: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Open minus closed parentheses up to each place, and least such values of blocks, pairs of blocks, and so on."""
    excess = np.cumsum(np.where(opens, 1, -1))
    blocks = -(-len(excess) // BLOCK)
    width = 1 << max(blocks - 1, 0).bit_length()
    padded = np.full(width * BLOCK, NOBODY)
    padded[:len(excess)] = excess
    levels = [padded.reshape(width, BLOCK).min(axis=1)]
    while len(levels[-1]) > 1:
        levels.append(levels[-1].reshape(-1, 2).min(axis=1))
    return padded, levels


def find_close(places: np.ndarray, padded: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """For each open parenthesis, the place where the excess first falls below its own: that which closes it."""
    aim, at, found = padded[places] - 1, places + 1, np.full(len(places), -1)

    def scan(which: np.ndarray) -> np.ndarray:
        """Look on in the block that each is in; those that reach its end are returned."""
        past = []
        while len(which):
            hit = padded[at[which]] == aim[which]
            found[which[hit]] = at[which[hit]]
            which = which[~hit]
            at[which] += 1
            end = at[which] % BLOCK == 0
            past.append(which[end])
            which = which[~end]
        return np.concatenate([np.array([], np.int64), *past])

    left = np.concatenate([w := np.arange(len(places))[places % BLOCK == BLOCK - 1], scan(np.setdiff1d(np.arange(len(places)), w))])
    block, level = at[left] // BLOCK, np.zeros(len(left), np.int64)
    for height, least in enumerate(levels):  # up, until a later block falls low enough
        here = level == height
        fits = here & (block < len(least))
        fits[fits] = least[block[fits]] <= aim[left[fits]]
        up = here & ~fits
        odd = up & (block % 2 == 1)
        block[up] = np.where(odd[up], block[up] // 2 + 1, block[up] // 2)
        level[up] += 1
    for height in range(len(levels) - 1, 0, -1):  # and down to the first such block in it
        here = level == height
        block[here] *= 2
        block[here] += levels[height - 1][block[here]] > aim[left[here]]
        level[here] -= 1
    at[left] = block * BLOCK
    scan(left)
    return found


class Shard:
    """The trie of conversations in sorted order, each given as a path of digests and weights of its nodes."""

    def __init__(self, paths: list[bytes], words: list[list[int]]):
        self.depth, self.parent, self.words, self.stacks = [0], [-1], [0], []
        stack, before = [0], b""
        for path, counts in zip(paths, words):
            shared, most = 0, min(len(path), len(before))
            while shared < most and path[shared:shared + DIGEST] == before[shared:shared + DIGEST]:
                shared += DIGEST
            stack = stack[:shared // DIGEST + 1]
            for count in counts[shared // DIGEST:]:
                self.depth.append(len(stack))
                self.parent.append(stack[-1])
                self.words.append(count)
                stack.append(len(self.depth) - 1)
            self.stacks.append(stack)
            before = path
        self.depth, self.parent, self.words = map(np.array, (self.depth, self.parent, self.words))

    def measure(self, weights: dict[str, np.ndarray]) -> None:
        """Sizes of every subtree from the weights of its nodes."""
        n = len(self.depth)
        places = 2 * np.arange(n) - self.depth
        opens = np.zeros(2 * n, bool)
        opens[places] = True
        close = find_close(places, *excess_tree(opens))
        end = np.arange(n) + (close - places + 1) // 2

        def over_subtree(values: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(values)])
            return total[end] - total[:-1]

        self.n_convs = over_subtree(weights["n_convs"])
        self.children = weights["children"] + np.bincount(self.parent[1:], minlength=n)
        pairs = ~opens[places + 1] & (weights["children"] == 0)
        self.leaves = over_subtree(weights["leaves"] + pairs)
        self.own_saving = (self.n_convs - 1) * self.words
        self.saved = over_subtree(weights["saved"] + self.own_saving)
        spans = np.stack([np.arange(n), end], axis=1).ravel()
        self.least = np.minimum.reduceat(np.append(weights["least"], NOBODY), spans)[::2]


def _weights(shard: Shard, rows: pa.Table) -> dict[str, np.ndarray]:
    """Weights of a shard's nodes: one conversation where a path ends, or what an earlier round found on a spine."""
    n = len(shard.depth)
    out = {name: np.zeros(n, np.int64) for name in WEIGHTS}
    out["least"][:] = NOBODY
    if "conv_id" in rows.column_names:
        last = np.array([stack[-1] for stack in shard.stacks])
        np.add.at(out["n_convs"], last, 1)
        np.minimum.at(out["least"], last, rows.column("conv_id").to_numpy())
        return out
    nodes = np.concatenate(shard.stacks)
    for name in WEIGHTS:
        add = np.minimum if name == "least" else np.add
        add.at(out[name], nodes, rows.column(name).combine_chunks().flatten().to_numpy())
    return out


def _key(path: bytes, depth: int) -> bytes:
    return hashlib.md5(path[:depth * DIGEST]).digest()


def _ends(shard: Shard, rows: pa.Table) -> list[str | None]:
    """Digest of the ids of conversations that end at each node."""
    if "conv_id" not in rows.column_names:
        return [None] * len(shard.depth)
    ids: dict[int, list[str]] = {}
    for stack, conv_id in zip(shard.stacks, rows.column("conv_id").to_pylist()):
        ids.setdefault(stack[-1], []).append(str(conv_id))
    nobody = hashlib.sha256(b"").hexdigest()
    return [hashlib.sha256(",".join(ids[n]).encode()).hexdigest() if n in ids else nobody for n in range(len(shard.depth))]


def _shard_rows(rows: pa.Table, whole: bool) -> pa.RecordBatch:
    """Finished nodes of one shard, and its two spines unless the shard holds the ``whole`` trie."""
    paths, words = rows.column("path").to_pylist(), rows.column("words").to_pylist()
    shard = Shard(paths, words)
    weights = _weights(shard, rows)
    shard.measure(weights)
    n, later = len(shard.depth), "conv_id" not in rows.column_names
    keys: list[bytes | None] = [None] * n
    edges = zip(shard.stacks, paths) if later else ((shard.stacks[i], paths[i]) for i in (0, -1))
    for stack, path in edges:
        for depth, node in enumerate(stack):
            keys[node] = keys[node] or _key(path, depth)
    open_ended = np.zeros(n, bool)
    spines = []
    if not whole:
        open_ended[shard.stacks[0] + shard.stacks[-1]] = True
        # Finished children count as weights of the spine that they hang from.
        hung = np.flatnonzero(~open_ended & open_ended[shard.parent])
        hung = hung[hung > 0]
        for name, values in (("n_convs", shard.n_convs), ("children", np.ones(n, np.int64)), ("leaves", shard.leaves),
                             ("saved", shard.saved)):
            np.add.at(weights[name], shard.parent[hung], values[hung])
        np.minimum.at(weights["least"], shard.parent[hung], shard.least[hung])
        given: set[int] = set()
        for i in dict.fromkeys((0, len(paths) - 1)):
            spine = {"path": paths[i], "words": words[i]}
            for name in WEIGHTS:
                nothing = NOBODY if name == "least" else 0
                spine[name] = [nothing if node in given else int(weights[name][node]) for node in shard.stacks[i]]
            spines.append(spine)
            given.update(shard.stacks[i])
    done = np.flatnonzero(~open_ended)
    up = shard.parent[done]
    ends = _ends(shard, rows)
    known = (up >= 0) & ~open_ended[up]
    table = {
        "conv_id": pa.array(shard.least[done]), "depth": pa.array(shard.depth[done]),
        "parent_conv_id": pa.array(shard.least[up], mask=~known), "n_convs": pa.array(shard.n_convs[done]),
        "n_children": pa.array(shard.children[done]), "n_leaves": pa.array(shard.leaves[done]),
        "saved_tokens": pa.array(shard.saved[done]), "ends_sha256": pa.array([ends[i] for i in done], pa.string()),
        "node_key": pa.array([keys[i] if whole or later else None for i in done], pa.binary()),
        "parent_key": pa.array([None if k or p < 0 else keys[p] for k, p in zip(known, up)], pa.binary())}
    nodes = pa.StructArray.from_arrays(list(table.values()), list(table))
    spine_type = pa.struct([("path", pa.binary()), ("words", pa.list_(pa.int64())), *((w, pa.list_(pa.int64())) for w in WEIGHTS)])
    return pa.RecordBatch.from_arrays(
        [pa.concat_arrays([nodes, pa.nulls(len(spines), nodes.type)]),
         pa.concat_arrays([pa.nulls(len(nodes), spine_type), pa.array(spines, spine_type)])], names=["node", "spine"])


def _round(rows: DataFrame, size: int | None = None) -> DataFrame:
    """Build a trie for each run of ``size`` sorted rows, or a whole one from all."""
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, size and size - n)
                waiting.append(part)
                n, batch = n + part.num_rows, batch.slice(part.num_rows)
                if n == size:
                    yield _shard_rows(pa.Table.from_batches(waiting), False)
                    waiting, n = [], 0
        if n:
            yield _shard_rows(pa.Table.from_batches(waiting), size is None)

    return rows.mapInArrow(shards, f"node struct<{_fields(NODE_SCHEMA)}>, spine struct<{_fields(SPINE_SCHEMA)}>")


def _fields(schema: str) -> str:
    return ", ".join(f"{name}: {kind}" for name, kind in (part.split(" ") for part in schema.split(", ")))


def gather_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, turns)``, an array of ``(role, text)`` for each conversation of ``(conv_id, turn, role, text)``.

    Turns are ordered by number, null first, then by role and text. A null role
    or text becomes empty; rows without ``conv_id`` belong to no conversation.
    """
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.struct("turn", *said).alias("said"))
    chats = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))
    return chats.select("conv_id", F.transform("said", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))


def _digests_of_ends(chats: DataFrame, keys: DataFrame) -> DataFrame:
    """``(node_key, ends_sha256)``: ids of conversations that end at these nodes, hashed as they stream by in order."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, hashlib.sha256()

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([state.hexdigest()])],
                                              names=["node_key", "ends_sha256"])

        for batch in batches:
            for key, conv_id in zip(*(batch.column(c).to_pylist() for c in ("node_key", "conv_id"))):
                if key != last:
                    if last is not None:
                        yield row()
                    last, state = key, hashlib.sha256()
                    state.update(str(conv_id).encode())
                else:
                    state.update(f",{conv_id}".encode())
        if last is not None:
            yield row()

    ends = chats.select(F.unhex(F.md5("path")).alias("node_key"), "conv_id").join(keys, "node_key", "left_semi")
    return ends.repartition("node_key").sortWithinPartitions("node_key", "conv_id") \
        .mapInArrow(digest, "node_key binary, ends_sha256 string")


def conversation_trie(chats: DataFrame, shard: int = SHARD) -> DataFrame:
    """One row for each distinct beginning of the conversations ``(conv_id, turns)``, from none of their turns on.

    ``turns`` is an array of ``(role, text)`` as from ``gather_turns``; null counts
    as no turns, and so does a null role or text as an empty one. ``conv_id`` is
    the smallest id that begins so and ``parent_conv_id`` that of the beginning
    one turn shorter; ``n_convs`` conversations begin so, ``n_children`` longer
    beginnings follow, and ``n_leaves`` in the subtree have none. ``saved_tokens``
    adds up what storing each turn of the subtree once saves, in words.
    ``ends_sha256`` is a digest of the ids that end here, ascending and joined by
    commas. Rows without an id are left out, a repeated row counts again, and no
    rows give no result.
    """
    turn = F.transform(F.coalesce("turns", F.array().cast(chats.schema["turns"].dataType)), lambda t: F.struct(
        F.coalesce(t.role, F.lit("")).alias("role"), F.coalesce(t.text, F.lit("")).alias("text")))
    said = chats.where("conv_id is not null").select(F.col("conv_id").cast("long"), turn.alias("turns"))
    digests = F.transform("turns", lambda t: F.md5(F.concat(F.length(t.role).cast("string"), F.lit(" "), t.role, t.text).cast("binary")))
    rows = stored(said.select(
        "conv_id", F.unhex(F.array_join(digests, "")).alias("path"),
        F.transform("turns", lambda t: F.regexp_count(t.text, F.lit(WORD)).cast("long")).alias("words")), "conversations")

    rounds, left = [stored(_round(rows.orderBy("path", "conv_id"), shard), "trie")], 0
    while True:
        spines = rounds[-1].where("spine is not null").select("spine.*")
        left, before = spines.count(), left
        if left <= shard or left == before:
            break
        rounds.append(stored(_round(spines.orderBy("path"), shard), "trie"))
    rounds.append(stored(_round(spines.coalesce(1).sortWithinPartitions("path")), "trie"))
    nodes = reduce(DataFrame.union, [r.where("node is not null").select("node.*") for r in rounds])

    merged = nodes.where("node_key is not null")
    parents = merged.select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("of_parent"))
    ends = _digests_of_ends(rows, merged.select("node_key")).withColumnRenamed("ends_sha256", "of_spine")
    return nodes.join(parents, "parent_key", "left").join(ends, "node_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "of_parent").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", "of_spine", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
