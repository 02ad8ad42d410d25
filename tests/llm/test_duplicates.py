"""Repeated passages, near duplicates of texts and vectors, and components, against brute force on made-up rows."""

import random
import re
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_each_group
from procura.llm.components import components
from procura.llm.near_duplicates import by_first_shingles, near_duplicates
from procura.llm.repeats import BATCH_BYTES, _Batch, remove_repeats
from procura.llm.vectors import meetings, similar_vectors

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Texts that share passages, with near and exact copies, short, empty and null ones."""
    draw = random.Random(3)
    words = [f"w{n}" for n in range(400)]
    base = [[draw.choice(words) for _ in range(120)] for _ in range(12)]
    rows = [" ".join(b) for b in base] + [" ".join(b) for b in base[:3]]
    for b in base[:6]:
        for changes in (1, 4, 9):
            copy = list(b)
            for _ in range(changes):
                copy[draw.randrange(120)] = draw.choice(words)
            rows.append(" \n".join(copy))
    rows += [" ".join(base[0][20:60] + base[7][10:24] + base[8][5:17]), "too short", "Too  short", "", " ", None]
    return dict(enumerate(draw.sample(rows, len(rows))))


def reach(ids, links):
    group = {i: i for i in ids}
    for a, b in list(links) * len(group):
        group[a] = group[b] = min(group[a], group[b])
    return group


def test_repeats_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(n, t, "x") for n, t in texts.items()], "doc_id long, text string, n_words string")
    found = {r.doc_id: r for r in remove_repeats(docs).collect()}
    words, first = {n: WORD.findall(t or "") for n, t in texts.items()}, {}
    for n in sorted(words):
        for at in range(len(words[n]) - 12):
            first.setdefault(tuple(words[n][at:at + 13]), n)
    for n, own in words.items():
        gone = {at + k for at in range(len(own) - 12) if first[tuple(own[at:at + 13])] < n for k in range(13)}
        assert (found[n].n_words, found[n].n_removed) == (len(own), len(gone))
        assert found[n].text == (" ".join(w for k, w in enumerate(own) if k not in gone) if gone else texts[n])
    assert remove_repeats(docs.limit(0)).count() == 0


def test_a_batch_of_documents_takes_little_memory():
    draw = np.random.default_rng(1)  # made-up texts of five-letter words
    texts = [" ".join(f"w{n:04}" for n in draw.integers(0, 10_000, 1000)) for _ in range(BATCH_BYTES // 6000)]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    tracemalloc.start()
    try:
        _Batch(table, 13)
        assert tracemalloc.get_traced_memory()[1] < 80 << 20
    finally:
        tracemalloc.stop()


def test_columns_of_any_name_are_kept(spark):
    docs = spark.sql("select id doc_id, 'a b' text, 'x' batch_of_documents, 'y' N_words, 'z' row_key from range(3)")
    left = remove_repeats(docs)
    assert left.columns == ["doc_id", "text", "batch_of_documents", "row_key", "n_words", "n_removed"]
    assert {(r.batch_of_documents, r.row_key, r.n_words) for r in left.collect()} == {("x", "z", 2)}
    kept = keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == [(0, "a b", "x", "y", "z")]


def test_near_duplicates_equal_brute_force(spark, texts):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    sets = {}
    for n, text in texts.items():
        words = WORD.findall((text or "").lower())
        sets[n] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    group = reach(sets, links)
    for r in near_duplicates(docs).collect():
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_texts_that_only_share_a_frequent_line_are_not_compared(spark):
    line = " ".join(f"line{n}" for n in range(16))
    rows = [(n, f"{line} " + " ".join(f"own{n}x{k}" for k in range(9))) for n in range(200)]
    rows += [(200, rows[7][1].replace("line0 ", "")), (201, f"{line} more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("in_group", F.col("doc_id"))
    met = by_first_shingles(docs.select("doc_id", "in_group"), docs, 5, 75)
    met = {tuple(r.ids) for r in met.groupBy("bucket").agg(F.sort_array(F.collect_list("doc_id")).alias("ids")).collect()}
    assert {ids for ids in met if len(ids) > 1} == {(7, 200)}
    groups = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert groups == {n: 7 if n == 200 else n for n in range(202)}


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    one, two, three, four = (" ".join(f"{x}{n}" for n in range(60)) for x in "abcd")
    rows = [(1, one), (1, one), (1, one + " more"), (2, one), (None, one), (None, two), (None, two), (3, three), (3, four), (4, four)]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, source string")
    left = keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(r.text[0] for r in left) == ["a", "b", "c", "d"] and {r.source for r in left} == {"x"}
    assert {r.text[0]: r.doc_id for r in left} == {"a": 1, "b": None, "c": 3, "d": 3}


def test_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    centre = draw.normal(size=(20, 8))
    rows = [[float(x) for x in centre[n % 20] + draw.normal(size=8) * 0.25] for n in range(200)]
    rows += [rows[0], None, [0.0] * 8, [float("nan")] * 8, [1.0, None], [1.0, 2.0], [2.0, 4.0], []]
    found = {r.vec_id: r for r in similar_vectors(
        spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).collect()}
    links = []
    for a, b in combinations(range(len(rows)), 2):
        x, y = rows[a], rows[b]
        if x and y and len(x) == len(y) and None not in x + y and np.isfinite(x + y).all() and any(x) and any(y):
            if np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= 0.9:
                links.append((a, b))
    group = reach(range(len(rows)), links)
    assert len(links) > 100
    for n in range(len(rows)):
        assert (found[n].n_links, found[n].component_id) == (sum(n in pair for pair in links), group[n])


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(n, n + 1) for n in range(10, 60)] + [(100, n) for n in range(101, 140)] + [(5, 5), (None, 3)]
    found = dict(components(spark.createDataFrame(links, "a long, b long").repartition(8)).collect())
    assert found == {n: 10 for n in range(11, 61)} | {n: 100 for n in range(101, 140)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_vectors_travel_once_for_each_block_and_pairs_meet_once(spark):
    assigned = spark.createDataFrame([(n % 3, [0, 1, 2], n, 1, b"") for n in range(90)],
                                     "cell long, meets array<long>, vec_id long, copies long, vector binary")
    rows = meetings(assigned, 10).collect()
    assert len(rows) == 90 * 9
    groups = {}
    for r in rows:
        groups.setdefault((r.low, r.high), []).append((r.vec_id, r.block))
    met = [(min(a, b), max(a, b)) for (low, high), some in groups.items() for a, x in some if x == low
           for b, y in some if y == high and (low < high or a < b)]
    assert sorted(met) == [(a, b) for a in range(90) for b in range(a + 1, 90)]
