import numpy as np
import pytest

from procura.llm import hard_negatives as hn

ROW = "vec_id long, label int, embedding array<float>, rank int, numbers string"


def brute_force(rows, anchors, n_positives=5, n_negatives=3):
    usable = {(i, label, tuple(np.floor(256 * np.array(v, float)).astype(int))) for i, label, v, *_ in rows
              if None not in (i, label, v) and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for anchor, own, a in usable:
        if anchor not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i, label) for i, label, b in usable if i != anchor)
        for positive, p, _ in [s for s in scored if s[2] == own][:n_positives]:
            fits = [(n, s) for s, n, label in scored if label != own and 50 * -positive <= -100 * s <= 95 * -positive]
            out += [(anchor, p, rank, n, -positive, -s) for rank, (n, s) in enumerate(fits[:n_negatives], 1)]
    return sorted(out)


def made_up_rows(n, seed, size=12):
    numbers = np.random.default_rng(seed)
    centres = numbers.normal(size=(3, size))
    vectors = centres[numbers.integers(0, 3, n)] + 0.7 * numbers.normal(size=(n, size))
    vectors = (vectors / np.linalg.norm(vectors, axis=1)[:, None]).astype(np.float32)
    return [(i, int(numbers.integers(0, 3)), v.tolist(), 0, "x") for i, v in enumerate(vectors)]


def test_look_ups_give_exact_inner_products():
    numbers = np.random.default_rng(1)
    left, right = numbers.integers(-300, 300, (50, 19)), numbers.integers(-300, 300, (7, 19))
    assert (hn.scores(hn.pack_planes(left, 10), hn.subset_sums(right)) == left @ right.T).all()


@pytest.mark.parametrize("blocks", [(40, 5, 2), None])
def test_negatives_equal_brute_force(spark, monkeypatch, blocks):
    if blocks:
        for name, value in zip(("CANDIDATES", "ANCHORS", "TABLES"), blocks):
            monkeypatch.setattr(hn, name, value)
    rows = made_up_rows(300, 5)
    rows += [(1000 + i, rows[i][1] if i % 2 else (rows[i][1] + 1) % 3, rows[i][2], 0, "x") for i in range(40)]  # ties
    rows += rows[:9]
    rows += [(None, 1, rows[0][2], 0, "x"), (2000, None, rows[0][2], 0, "x"), (2001, 1, None, 0, "x"), (2002, 1, [], 0, "x"),
             (2003, 1, [float("nan"), 1.0], 0, "x"), (2004, 1, [float("inf")], 0, "x"), (2005, 1, [None, 0.5], 0, "x")]
    df = spark.createDataFrame(rows, ROW)
    anchors = [i for i, *_ in rows if i is not None and i % 10 == 0]
    found = hn.hard_negatives(df, df.where("vec_id % 10 = 0"))
    result = brute_force(rows, anchors)
    assert len(result) > 200
    assert sorted(tuple(r) for r in found.collect()) == result


def test_no_vectors(spark):
    df = spark.createDataFrame([], ROW)
    assert hn.hard_negatives(df, df).collect() == []
