import random
import re

from pyspark.sql import functions as F

from procura.llm.fingerprints import GRAM, WINDOW, as_text, fingerprint, fingerprints, likeness, shared_places

GUARANTEED = GRAM + WINDOW - 1


def runs(text):
    """Runs of letters, found step by step."""
    out = []
    for word in re.findall(r"[^ \t-\r]+", text):
        run = ""
        for letter in word:
            alone = "฀" <= letter <= "໿" or "぀" <= letter <= "鿿"
            if run and (alone or len(run) == 4 or run == run[0] and "฀" <= run[0] <= "鿿"):
                out, run = [*out, run], ""
            run += letter
        out.append(run)
    return out


def kept(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    return [[tuple(k) for k in r.fingerprint] for r in fingerprints(df).orderBy("doc_id").collect()]


def made_up(n, seed):
    random.seed(seed)
    return " ".join("".join(random.choices("abcdefgh", k=random.randint(1, 9))) for _ in range(n))


def test_the_least_hash_of_each_window_is_kept(spark):
    texts = [made_up(n, n) for n in (1, 2, 5, 12, 300)] + ["a b " * 60, "กขค " + "見本の文" * 20 + made_up(9, 1)]
    df = spark.createDataFrame([(i, " ".join(g)) for t in texts for r in [runs(t)]
                                for i, g in enumerate(r[at:at + GRAM] for at in range(max(len(r) - GRAM + 1, 1)))],
                               "at long, gram string")
    words = F.split("gram", " ")
    hashed = df.select("gram", F.shiftrightunsigned(F.xxhash64(*[F.get(words, i) for i in range(GRAM)]), 32).alias("h"))
    known = {r.gram: r.h for r in hashed.collect()}
    for text, found in zip(texts, kept(spark, texts)):
        r = runs(text)
        hashes = [known[" ".join(r[at:at + GRAM])] for at in range(max(len(r) - GRAM + 1, 1))]
        expected = set()
        for start in range(max(len(hashes) - WINDOW + 1, 1)):
            window = hashes[start:start + WINDOW]
            last = max(i for i, h in enumerate(window) if h == min(window))
            expected.add((window[last], start + last))
        assert sorted(found, key=lambda k: k[1]) == found
        assert set(found) == expected and len(found) == len(expected)


def test_a_shared_passage_is_found_at_its_place(spark):
    for seed in range(8):
        passage = " ".join("".join(random.Random(seed * 100 + i).choices("klmnop", k=4)) for i in range(GUARANTEED))
        pair = [f"{made_up(30, seed)} {passage} {made_up(20, seed + 50)}", f"{made_up(7, seed + 90)} {passage}"]
        df = spark.createDataFrame([tuple(pair)], "a string, b string")
        both = df.select(shared_places(fingerprint(F.col("a")), fingerprint(F.col("b")))).first()[0]
        first, second = (runs(text) for text in pair)
        assert both
        assert all(first[k.place:k.place + GRAM] == second[k.other_place:k.other_place + GRAM] for k in both)


def test_likeness(spark):
    text = made_up(400, 7)
    pairs = [(text, text), (text, text[:len(text) * 3 // 4] + made_up(100, 8)), (text, made_up(400, 9)), ("", None), ("", "a"), ("a", "a")]
    df = spark.createDataFrame(pairs, "a string, b string")
    same, edited, other, empty, one_empty, short = (r[0] for r in df.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect())
    assert (same, other < 0.05, empty, one_empty, short) == (1, True, 1, 0, 1)
    assert 0.6 < edited < 0.9


def test_odd_texts(spark):
    long_text = made_up(200_000, 3)  # several sections
    rows = [(None, "a b"), (1, None), (2, ""), (2, ""), (3, " \n\t"), (4, long_text), (5, "x" * 300_000), (6, "\U0001f600" * 9)]
    df = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, fingerprint string")
    found = fingerprints(df).select("doc_id", "n_chars", "fingerprint", as_text(F.col("fingerprint")).alias("t")).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert [by_id[i].t for i in (1, 2, 3)] == ["", "", ""]
    assert by_id[4].n_chars == len(long_text) and by_id[4].fingerprint[-1].place > 65536
    places = [k.place for k in by_id[4].fingerprint]
    assert places == sorted(set(places))
    assert len(by_id[6].fingerprint) == 1
    assert fingerprints(df.limit(0)).collect() == []
