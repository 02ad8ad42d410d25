"""Table operators against brute force on small rows built here."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from procura.operators import attach_group_stats, count_covering_intervals, first_key_date, walk_links
from procura.plans import items as item_jobs
from procura.sources import Tables


# Small rows in this module are made up for the test.


def test_walk_links_chain_broken_cycle_and_self_loop(spark):
    nodes = spark.createDataFrame([
        ("S", "a", "b"), ("S", "b", "c"), ("S", "c", None),      # chain to c
        ("S", "d", "zz"),                                      # reference to a missing node
        ("S", "e", "f"), ("S", "f", "e"),                      # two-node cycle
        ("S", "g", "g"),                                       # self loop
        ("T", "a", "b"),                                       # other system: b is missing there
    ], "src string, id string, nxt string")
    got = {(r.src, r.id): (r.end_id, r.steps, r.broken, r.cyclic)
           for r in walk_links(nodes, ["src", "id"], ["src", "nxt"]).collect()}
    assert got == {
        ("S", "a"): ("c", 2, False, False), ("S", "b"): ("c", 1, False, False),
        ("S", "c"): ("c", 0, False, False), ("S", "d"): ("d", 0, True, False),
        ("S", "e"): ("f", 1, False, True), ("S", "f"): ("e", 1, False, True),
        ("S", "g"): ("g", 0, False, True), ("T", "a"): ("a", 0, True, False),
    }


def brute_force_cover(points, intervals):
    out = []
    for key, day in points:
        n = sum(1 for k, s, e in intervals
                if None not in key and k == key and s is not None and e is not None and s <= day <= e)
        out.append((key, day, n))
    return out


def test_count_covering_intervals_matches_brute_force(spark):
    rng = random.Random(7)
    base = dt.date(2020, 1, 1)
    keys = [("EP1", "HOT", "P1")] * 6 + [("EP1", f"M{i}", "P1") for i in range(4)] + [("EP2", "HOT", None)]
    points = [(rng.choice(keys), base + dt.timedelta(days=rng.randrange(0, 900))) for _ in range(400)]
    intervals = []
    for _ in range(60):
        key = rng.choice(keys)
        start = base + dt.timedelta(days=rng.randrange(-100, 900))
        end = start + dt.timedelta(days=rng.randrange(-5, 300))
        intervals.append((key, start, end))
    intervals.append((keys[0], dt.date(1900, 1, 1), dt.date(9999, 12, 31)))   # open-ended validity
    intervals.append((keys[0], None, dt.date(2021, 1, 1)))
    p = spark.createDataFrame([(i, *k, d) for i, (k, d) in enumerate(points)],
                              "pid int, source string, material string, plant string, day date")
    iv = spark.createDataFrame([(*k, s, e) for k, s, e in intervals],
                               "source string, material string, plant string, valid_from date, valid_to date")
    got = count_covering_intervals(p, iv, ["source", "material", "plant"], "day", "valid_from", "valid_to",
                                   keep_uncovered=True)
    have = sorted((r.pid, r.covering) for r in got.collect())
    want = sorted((i, n) for i, (_, _, n) in enumerate(brute_force_cover(points, intervals)))
    assert have == want


def test_attach_group_stats_groups_nulls_together(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", None), (None, "x")], "k string, v string")
    rows = attach_group_stats(df, ["k"], {"n": F.count(F.lit(1))}).collect()
    got = sorted(((r.k, r.n) for r in rows), key=repr)
    assert got == sorted([("a", 2), ("a", 2), ("b", 1), (None, 1)], key=repr)


def test_first_key_date_keeps_null_keys(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 2), (None, 3)], "k string, day int")
    assert sorted(tuple(r) for r in first_key_date(df, ["k"], "day").collect() if r.k) == [("a", 1)]
    assert first_key_date(df, ["k"], "day").count() == 3


def test_approx_distinct_within_five_percent(spark, sf001):
    po_item = Tables(spark, sf001).po_item
    exact = {r.plant_code: r.n for r in po_item.groupBy("plant_code").agg(
        F.count_distinct("material").alias("n")).collect()}
    approx = {r.plant_code: r.approx_materials for r in item_jobs.approx_distinct_materials_per_plant(po_item).collect()}
    assert set(approx) == set(exact)
    for plant, n in exact.items():
        assert abs(approx[plant] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_tolerance(spark, sf001):
    po_item = Tables(spark, sf001).po_item
    lines = item_jobs.priced_lines(po_item).select("material_group", "unit_price").collect()
    by_group = {}
    for r in lines:
        by_group.setdefault(r.material_group, []).append(r.unit_price)
    got = item_jobs.approx_unit_price_quantiles(po_item).collect()
    assert {r.material_group for r in got} == set(by_group)
    for r in got:
        values = sorted(by_group[r.material_group])
        n = len(values)
        assert r.lines == n
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            target, slack = max(1, math.ceil(q * n)), math.ceil(0.01 * n)
            positions = [i + 1 for i, v in enumerate(values) if v == value]
            assert positions and min(abs(p - target) for p in positions) <= slack


def test_heavy_hitters_cover_every_material_above_one_percent(spark, sf001):
    po_item = Tables(spark, sf001).po_item
    total = po_item.count()
    shares = {r.material: r.n / total for r in po_item.filter(F.col("material").isNotNull())
              .groupBy("material").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.material: r.approx_share for r in item_jobs.heavy_hitter_materials(po_item).collect()}
    assert {m for m, s in shares.items() if s >= 0.01} <= set(got)
    assert all(shares[m] >= 0.009 and abs(got[m] - shares[m]) <= 0.001 for m in got)


def test_lookup_text_keeps_each_systems_text_and_latest(spark):
    from procura.operators import lookup_text
    fact = spark.createDataFrame([("EP1", "CC1"), ("EP2", "CC1"), ("EP1", "CC9")], "source string, cost_center string")
    texts = spark.createDataFrame([
        ("EP1", "CC1", "E", "Old", dt.date(2020, 1, 1)), ("EP1", "CC1", "E", "New", dt.date(2024, 1, 1)),
        ("EP2", "CC1", "E", "New", dt.date(2024, 1, 1)), ("EP2", "CC1", "D", "Neu", dt.date(2024, 1, 1))],
        "source string, cost_center string, language string, text string, valid_to date")
    got = sorted((tuple(r) for r in lookup_text(fact, texts, ["source", "cost_center"], ["text"], "E",
                                                latest="valid_to").collect()), key=repr)
    assert got == sorted([("EP1", "CC1", "New"), ("EP2", "CC1", "New"), ("EP1", "CC9", None)], key=repr)


def test_clean_names_rank_and_sorted_distinct(spark):
    import pytest
    from procura.operators import clean_column_names, rank_in_group, sorted_distinct
    df = spark.createDataFrame([("a", 2), ("a", 2), ("a", 1), ("b", 5)], "`Part Nr.` string, `Qty (pc)` int")
    assert clean_column_names(df).columns == ["part_nr", "qty_pc"]
    assert clean_column_names(spark.createDataFrame([(1, 2, 3)], "`a-b` int, `_A__b ` int, `%` int")).columns == \
        ["ab", "a_b", "none"]
    with pytest.raises(ValueError):
        clean_column_names(spark.createDataFrame([(1, 2)], "`A b` int, `a_B` int"))
    clean = clean_column_names(df)
    assert [tuple(r) for r in sorted_distinct(clean, ["part_nr", "qty_pc"]).collect()] == [("a", 1), ("a", 2), ("b", 5)]
    ranks = sorted(tuple(r) for r in rank_in_group(clean, ["part_nr"], ["qty_pc"]).collect())
    assert ranks == [("a", 1, 1), ("a", 2, 2), ("a", 2, 2), ("b", 5, 1)]


def walked_step_by_step(links):
    """End, steps, broken and cyclic of each walk, one link at a time."""
    out = {}
    for start in links:
        seen, at = [start], start
        while links[at] in links and links[at] not in seen:
            at = links[at]
            seen.append(at)
        out[start] = (at, len(seen) - 1, links[at] is not None and links[at] not in links, links[at] in seen)
    return out


def test_walks_over_long_chains_and_circles(spark):
    choose = random.Random(5)
    links = {n: n + 1 for n in range(1000)} | {1000: None}
    links |= {n: 2000 + choose.randrange(170) for n in range(2000, 2150)}  # some refer to missing nodes
    links |= {n: 3000 + (n + 1) % 37 for n in range(3000, 3037)} | {n: n - 1 for n in range(3037, 3100)} | {4000: 4000}
    nodes = spark.createDataFrame(list(links.items()), "id long, nxt long")
    found = {r.id: (r.end_id, r.steps, r.broken, r.cyclic) for r in walk_links(nodes, ["id"], ["nxt"]).collect()}
    assert found == walked_step_by_step(links)
