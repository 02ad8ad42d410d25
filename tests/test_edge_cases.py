"""Hand-written rows for the tricky semantics of the column functions and checks."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from procura.functions import (
    blocked_flag, convert_amount, live_status_number, pad_code, rescale_currency, slug_label,
    slugify, strip_leading_zeros, strip_upload_prefix, strip_zeros_if_digits, validity_status,
    verdict,
)
from procura.operators import filter_id_range


# Texts, codes and amounts in this module are made up for the test.


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def collect(df, expr):
    return [r[0] for r in df.select(expr.alias("r")).collect()]


def test_pad_code_pads_and_cuts(spark):
    df = one_column(spark, ["1501", "1234567", None])
    assert collect(df, pad_code("v")) == ["1501--", "123456", None]


def test_strip_zeros(spark):
    df = one_column(spark, ["000120", "00A1", "000"])
    assert collect(df, strip_leading_zeros("v")) == ["120", "A1", ""]
    assert collect(df, strip_zeros_if_digits("v")) == ["120", "00A1", ""]


def test_slug_and_label(spark):
    df = one_column(spark, [" Lead__(II) oxide ", "a - b", None, "!!", "___", "Écrou M8", "tab\there"])
    assert collect(df, slugify("v")) == ["lead_ii_oxide", "a__b", None, "", "", "crou_m8", "tab_here"]
    assert collect(df, slug_label("v")) == ["lead_ii_oxide", "a__b", "none", "none", "", "crou_m8", "tab_here"]


def test_strip_upload_prefix(spark):
    df = one_column(spark, ["1700-a-b.csv", "plain.csv"])
    assert collect(df, strip_upload_prefix("v")) == ["a-b.csv", "plain.csv"]


def test_id_range_drops_unparsable_ids_without_error(spark):
    df = one_column(spark, ["0000100000", "0000150000", "9AB", "AB1", "V12345X", None])
    kept = [r.v for r in filter_id_range(df, "v", 100000, 300000, "9").collect()]
    assert kept == ["0000150000", "9AB"]


def test_blocked_flag(spark):
    df = spark.createDataFrame(
        [(None, None, "01"), (None, None, "X"), (None, None, ""), (None, None, "1.5"), ("X", None, None),
         (None, "X", None), (None, None, None)],
        "posting_block string, purchasing_block string, block_function string")
    assert collect(df, blocked_flag()) == ["block", None, None, None, "block", "block", None]


def test_validity_status_is_inclusive(spark):
    as_of = dt.date(2025, 1, 1)
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 1), as_of, None), (as_of, as_of, None), (dt.date(2024, 1, 1), as_of, "L"),
         (None, as_of, None), (dt.date(2025, 1, 2), dt.date(2026, 1, 1), None)],
        "valid_from date, valid_to date, deleted string")
    assert collect(df, validity_status("valid_from", "valid_to", "deleted", as_of)) == [
        "Active", "Active", "Pasive", "Pasive", "Pasive"]


def test_convert_amount_rounds_half_up_in_decimals(spark):
    df = spark.createDataFrame(
        [(Decimal("10.00"), "EUR", None), (Decimal("10.00"), "USD", Decimal("0.915500")),
         (Decimal("10.00"), "USD", None), (Decimal("1.005"), "USD", Decimal("1.000000"))],
        "amount decimal(18,3), currency string, rate decimal(12,6)")
    assert collect(df, convert_amount("amount", "currency", "rate")) == [
        Decimal("10.00"), Decimal("9.16"), None, Decimal("1.01")]


def test_rescale_currency_is_exact(spark):
    df = spark.createDataFrame([(Decimal("1.15"), c) for c in ("JPY", "TND", "USD")],
                               "rate decimal(18,2), currency string")
    got = collect(df, rescale_currency("rate", "currency", {"JPY": 0, "KRW": 0, "TND": 3}))
    assert got == [Decimal("115.000"), Decimal("0.115"), Decimal("1.150")]


def test_verdict_null_ok_is_ko_and_null_skip_in_scope(spark):
    df = spark.createDataFrame([(True, None), (None, None), (False, False), (True, True)],
                               "ok boolean, skip boolean")
    assert collect(df, verdict(F.col("ok"), F.col("skip"))) == [1, 0, 0, None]


def test_live_status_number(spark):
    df = one_column(spark, ["3 - Test", "4 - Live", "10 - Live", " 7 - Live", "4 - live ", "Live", "4", None])
    assert collect(df, live_status_number("v")) == [3, 4, 10, 7, 4, None, None, None]


def test_key_part_code_extraction_and_suffix(spark):
    from procura.functions import extract_code, key_part, suffix_code
    df = one_column(spark, ["SM1|DE", "SM2", None, "Plant INED", "Plant H158", "ab"])
    assert collect(df, key_part("v", "|", 1)) == ["SM1", "SM2", None, "Plant INED", "Plant H158", "ab"]
    assert collect(df, key_part("v", "|", 2)) == ["DE", "", None, "", "", ""]
    assert collect(df, suffix_code("v", 4, ("INED",))) == ["1|DE", "SM2", None, "", "H158", "ab"]
    segments = one_column(spark, ["x,SEA,CLM", "nothing", None, "PWT/LGT"])
    assert collect(segments, extract_code("v", ["CLM", "LGT", "SEA", "ELE", "INT", "PWT", "AFM"])) == [
        "SEA", "", None, "PWT"]


def test_case_casts_booleans_and_placeholders(spark):
    from procura.functions import standardize_case
    from procura.operators import booleans_to_strings, cast_columns, drop_placeholder_columns
    df = spark.createDataFrame([("straße", "nEW yORK", True, "12", "x")],
                               "name string, city string, flag boolean, n string, untitled_column string")
    cased = standardize_case(df, upper=["name", "missing"], title=["city"]).first()
    assert (cased.name, cased.city) == ("STRASSE", "New York")
    assert booleans_to_strings(df).first().flag == "true"
    assert cast_columns(df.withColumn("m", F.lit("1.5")), ["n", "m"], "int").select("n", "m").first() == (12, None)
    assert "untitled_column" not in drop_placeholder_columns(df).columns
    assert drop_placeholder_columns(df, "absent").columns == df.columns


def test_scope_filter_and_unions(spark):
    from procura.operators import filter_scope, union_aligned, union_or_empty
    df = spark.createDataFrame([("E", dt.date(2020, 1, 1)), ("E", dt.date(2021, 1, 1)), ("D", dt.date(2022, 1, 1))],
                               "language string, day date")
    kept = filter_scope(df, equals={"language": "E"}, after={"day": dt.date(2020, 1, 1)}).collect()
    assert [r.day for r in kept] == [dt.date(2021, 1, 1)]
    a = spark.createDataFrame([(1, "x")], "id int, a string")
    b = spark.createDataFrame([(2, "y")], "id int, b string")
    assert sorted(tuple(r) for r in union_aligned([a, b]).collect()) == [(1, "x", None), (2, None, "y")]
    assert union_or_empty(spark, [], a.schema).count() == 0
    assert union_or_empty(spark, [a, a], a.schema).count() == 2
