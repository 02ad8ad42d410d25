"""Property-based checks against plain-Python statements of the same rules.

All inputs are generated; none is real data.
"""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from procura.functions import slug_label, slugify
from procura.operators import count_covering_intervals, latest_per_key
from pyspark.sql import functions as F

TEXT = st.text(alphabet="abcXYZ09_ -()!\t\nÉßé‼", max_size=12)


def python_slug(text):
    if text is None:
        return None, "none"
    kept = re.sub(r"[^A-Za-z0-9_\s]", "", text, flags=re.ASCII)
    slug = re.sub(r"\s", "_", re.sub(r"^\s+|\s+$", "", re.sub("_+", " ", kept).lower(), flags=re.ASCII),
                  flags=re.ASCII)
    return slug, ("none" if kept == "" else slug)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=25))
def test_slug_and_label_follow_the_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: (r.slug, r.label) for r in df.select("i", slugify("t").alias("slug"),
                                                       slug_label("t").alias("label")).collect()}
    assert got == {i: python_slug(t) for i, t in enumerate(texts)}


DAY = st.integers(min_value=0, max_value=120)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(points=st.lists(st.tuples(st.sampled_from(["a", "b", None]), DAY), min_size=1, max_size=30),
       intervals=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), DAY), DAY),
                          max_size=12))
def test_interval_coverage_matches_brute_force(spark, points, intervals):
    base = dt.date(2024, 1, 30)
    p = spark.createDataFrame([(i, k, base + dt.timedelta(days=d)) for i, (k, d) in enumerate(points)],
                              "pid int, k string, day date")
    iv = spark.createDataFrame(
        [(k, None if s is None else base + dt.timedelta(days=s), base + dt.timedelta(days=e)) for k, s, e in intervals],
        "k string, valid_from date, valid_to date")
    got = {r.pid: r.covering for r in count_covering_intervals(
        p, iv, ["k"], "day", "valid_from", "valid_to", keep_uncovered=True).collect()}
    want = {i: sum(1 for ik, s, e in intervals if k is not None and ik == k and s is not None and s <= d <= e)
            for i, (k, d) in enumerate(points)}
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.integers(0, 5)), min_size=1, max_size=30))
def test_latest_per_key_keeps_the_newest_version(spark, versions):
    df = spark.createDataFrame([(k, v, f"{k}@{v}") for k, v in versions], "k string, v int, payload string")
    got = {r.k: r.payload for r in latest_per_key(df, ["k"], [F.col("v").desc()]).collect()}
    newest = {}
    for k, v in versions:
        newest[k] = max(newest.get(k, v), v)
    assert got == {k: f"{k}@{v}" for k, v in newest.items()}


MONEY = st.decimals(min_value=-10**6, max_value=10**6, places=2, allow_nan=False, allow_infinity=False)
RATE = st.decimals(min_value=0, max_value=1000, places=6, allow_nan=False, allow_infinity=False)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(MONEY, st.sampled_from(["EUR", "USD", "JPY", "TND", None]), st.one_of(st.none(), RATE)),
                min_size=1, max_size=25))
def test_money_conversion_and_rescaling_are_exact(spark, rows):
    from decimal import ROUND_HALF_UP, Decimal

    from procura.functions import convert_amount, rescale_currency
    df = spark.createDataFrame([(i, a, c, r) for i, (a, c, r) in enumerate(rows)],
                               "i int, amount decimal(18,2), currency string, rate decimal(12,6)")
    got = {r.i: (r.eur, r.scaled) for r in df.select(
        "i", convert_amount("amount", "currency", "rate").alias("eur"),
        rescale_currency("amount", "currency", {"JPY": 0, "KRW": 0, "TND": 3}).alias("scaled")).collect()}
    factors = {"JPY": Decimal(100), "TND": Decimal("0.1")}
    for i, (amount, currency, rate) in enumerate(rows):
        if currency == "EUR":
            eur = amount
        elif rate is None:
            eur = None
        else:
            eur = (rate * amount).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        scaled = (amount * factors.get(currency, Decimal(1))).quantize(Decimal("0.001"))
        assert got[i] == (eur, scaled), (amount, currency, rate)
