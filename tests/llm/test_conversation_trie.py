import hashlib
import random
import re

import numpy as np
import pytest

from procura.llm.conversation_trie import conversation_trie, excess_tree, find_close, gather_turns

CHATS = "conv_id long, turns array<struct<role:string,text:string>>"


def brute_force(chats):
    """Every node of the trie from its definition."""
    members = {}
    for conv_id, turns in chats:
        turns = [(role or "", text or "") for role, text in turns or []]
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append((conv_id, len(turns) == depth))
    out = []
    for node, of_node in members.items():
        below = [other for other in members if other[:len(node)] == node]
        childless = [b for b in below if not any(len(o) == len(b) + 1 and o[:-1] == b for o in members)]
        saved = sum((len(members[b]) - 1) * len(re.findall("[^\x20\x09-\x0D]+", b[-1][1])) for b in below if b)
        ends = ",".join(map(str, sorted(i for i, end in of_node if end)))
        out.append((min(i for i, _ in of_node), len(node), min(i for i, _ in members[node[:-1]]) if node else None,
                    len(of_node), sum(len(b) == len(node) + 1 for b in below), len(childless), saved,
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def trie(df, **options):
    return sorted((tuple(r) for r in conversation_trie(df, **options).collect()), key=str)


def test_each_parenthesis_finds_the_one_that_closes_it():
    random.seed(3)
    for size in (1, 2, 40, 700, 3000):
        opens, left, depth = [], size, 0
        while left or depth:
            opens.append(left > 0 and (depth == 0 or random.random() < 0.55))
            left, depth = left - opens[-1], depth + (1 if opens[-1] else -1)
        stack, expected = [], {}
        for place, is_open in enumerate(opens):
            if is_open:
                stack.append(place)
            else:
                expected[stack.pop()] = place
        places = np.flatnonzero(opens)
        opened = np.array([True, *opens, False])  # one pair around all, as the root's
        assert find_close(places + 1, *excess_tree(opened)).tolist() == [expected[p] + 1 for p in places.tolist()]


@pytest.mark.parametrize("shard", [1, 2, 7, 50_000])
def test_trie_equals_its_definition_however_small_the_shards(spark, shard):
    random.seed(shard)
    texts = ["", "a", "b c", " d\te\n", "é 中"]  # made up for the test
    chats = [(i, [(random.choice(["user", "assistant"]), random.choice(texts)) for _ in range(random.choice([0, 1, 2, 2, 3, 5]))])
             for i in random.sample(range(1000), 60)]
    chats += [(2000 + i, [("user", "same"), ("assistant", "again")]) for i in range(30)]
    assert trie(spark.createDataFrame(chats, CHATS), shard=shard) == brute_force(chats)


def test_odd_conversations(spark):
    long_text = "word " * 200_000
    chats = [(1, None), (2, []), (3, [(None, None)]), (4, [("", "")]), (5, [("user", long_text)]), (6, [("user", long_text)])]
    rows = trie(spark.createDataFrame([*chats, (None, [("user", "no id")])], CHATS))
    assert rows == brute_force(chats)
    assert trie(spark.createDataFrame([], CHATS)) == []


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "c", 0), (1, None, None, "a", 0), (1, 0, "user", None, 0), (1, 2, "user", "b", 0), (None, 0, "user", "x", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns int")
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in gather_turns(turns).collect()] == \
        [(1, [("", "a"), ("user", ""), ("user", "b"), ("user", "c")])]
