"""Sinks and incremental loads on small rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from procura.plans.history import load_versions, read_history
from procura.plans.items import append_item_batches, po_item_new_keys_append
from procura.sources import AssertionFailed, publish_table, write_snapshot, write_split
from procura.sources.schemas import PO_ITEM
from procura.quality.assertions import expect_primary_key


def item(source, doc, item_id, at, deleted=None, qty="1.000"):
    row = {f.name: None for f in PO_ITEM.fields}
    row.update(source=source, doc_id=doc, item_id=item_id, extracted_at=at, deleted=deleted,
               order_quantity=Decimal(qty), net_price=Decimal("1.00"), price_unit=1, item_category="0")
    return tuple(row[f.name] for f in PO_ITEM.fields)


def ts(day, hour=8):
    return dt.datetime(2024, 1, day, hour, 0, 0)


@pytest.fixture
def extract(spark):
    # Item rows made up for the test.
    rows = [
        item("EP1", "45", "00010", ts(1)),
        item("EP1", "45", "00010", ts(1)),            # exact repeat on the first day
        item("EP1", "45", "00010", ts(2), "L"),       # re-extracted on a later day
        item("EP1", "45", "00020", ts(2)),
        item("EP1", "45", "00020", ts(2)),            # repeated within its first batch
        item("EP2", "45", "00010", ts(3)),            # same number, other system
        item("EP1", None, "00010", ts(3)),            # null key part: always appended
        item("EP1", None, "00010", ts(4)),
        item("EP1", "46", "00010", ts(4, 23)),
    ]
    return spark.createDataFrame(rows, PO_ITEM)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_append_batches_resumes_and_equals_closed_form(spark, extract, tmp_path):
    out = str(tmp_path / "appended")
    assert append_item_batches(extract, out, max_batches=2) == [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    assert append_item_batches(extract, out) == [dt.date(2024, 1, 3), dt.date(2024, 1, 4)]
    assert append_item_batches(extract, out) == []
    written = spark.read.parquet(out).select(*extract.columns, "batch_date")
    assert rows_of(written) == rows_of(po_item_new_keys_append(extract))
    assert written.count() == 8


def test_current_items_do_not_depend_on_the_order_of_loads(spark, extract, tmp_path):
    root = str(tmp_path / "items")
    late, early = extract.filter(F.dayofmonth("extracted_at") >= 2), extract.filter(F.dayofmonth("extracted_at") < 2)
    for load in (late, early, early):
        load_versions(load, root)
    current = read_history(spark, root).where("is_current")
    deleted = {(r.source, r.doc_id, r.item_id): r.deleted for r in current.collect()}
    assert deleted[("EP1", "45", "00010")] == "L"
    assert current.count() == 5


def test_failed_assertion_keeps_previous_output(spark, tmp_path):
    out = str(tmp_path / "table")
    good = spark.createDataFrame([("a",), ("b",)], "pk string")
    write_snapshot(good, out, checks=[lambda df: expect_primary_key(df, ["pk"])])
    bad = spark.createDataFrame([("a",), ("a",), (None,)], "pk string")
    with pytest.raises(AssertionFailed) as failure:
        write_snapshot(bad, out, checks=[lambda df: expect_primary_key(df, ["pk"])])
    assert failure.value.failures == {"pk_unique": 3}
    assert sorted(r.pk for r in spark.read.parquet(out).collect()) == ["a", "b"]


def test_split_sends_each_row_to_one_route(spark, tmp_path):
    df = spark.range(10).withColumn("even", F.col("id") % 2 == 0)
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    write_split(df, {a: F.col("even"), b: ~F.col("even")}, columns={a: ["id"], b: ["id"]})
    left = {r.id for r in spark.read.parquet(a).collect()}
    right = {r.id for r in spark.read.parquet(b).collect()}
    assert left | right == set(range(10)) and not left & right


def test_append_batches_on_the_extract_in_two_runs(spark, sf001, tmp_path):
    from procura.sources import Tables
    po_item = Tables(spark, sf001).po_item
    out = str(tmp_path / "appended")
    first = append_item_batches(po_item, out, max_batches=100)
    rest = append_item_batches(po_item, out)
    assert len(first) == 100 and rest and rest[0] > first[-1]
    written = spark.read.parquet(out).select(*po_item.columns, "batch_date")
    assert rows_of(written) == rows_of(po_item_new_keys_append(po_item))


def test_late_rows_of_loaded_days_still_arrive(spark, tmp_path):
    # Item rows made up for the test.
    out = str(tmp_path / "late")
    first = [item("EP1", "45", "00010", ts(5)), item("EP1", None, "00010", ts(5))]
    late = [item("EP1", "46", "00010", ts(5, 15)), item("EQ3", "45", "00010", ts(4)), item("EP1", "45", "00010", ts(6), "L")]
    assert append_item_batches(spark.createDataFrame(first, PO_ITEM), out) == [dt.date(2024, 1, 5)]
    both = spark.createDataFrame(first + late, PO_ITEM)
    assert append_item_batches(both, out) == [dt.date(2024, 1, 4), dt.date(2024, 1, 5)]
    assert append_item_batches(both, out) == []
    keys = [(r.source, r.doc_id) for r in spark.read.parquet(out).collect()]
    assert sorted(keys, key=str) == sorted([("EP1", "45"), ("EP1", None), ("EP1", "46"), ("EQ3", "45")], key=str)


def test_snapshot_writes_the_rows_it_checked(spark, tmp_path):
    path = str(tmp_path / "snapshot")
    write_snapshot(spark.range(3), path)
    broken = spark.range(5).withColumn("id", F.expr("if(id = 4, raise_error('made up for the test'), id)").cast("long"))
    with pytest.raises(Exception, match="made up for the test"):
        write_snapshot(broken, path)
    assert spark.read.parquet(path).count() == 3
    random_rows = spark.range(1000).select(F.floor(F.rand() * 1e12).alias("id"))
    seen = []
    write_snapshot(random_rows, path, checks=[lambda df: seen.append({r.id for r in df.collect()}) or expect_primary_key(df, ["id"])])
    assert {r.id for r in spark.read.parquet(path).collect()} == seen[0]


def test_readers_see_one_whole_version(spark, tmp_path):
    def rows():
        return sorted(tuple(r) for r in spark.table("published_parts").collect())

    folder = str(tmp_path)
    publish_table(spark.createDataFrame([("a",), ("b",)], "pk string"), "published_parts", folder)
    assert rows() == [("a",), ("b",)]
    bad = spark.createDataFrame([("c",), ("c",)], "pk string")
    with pytest.raises(AssertionFailed):
        publish_table(bad, "published_parts", folder, checks=[lambda df: expect_primary_key(df, ["pk"])])
    stops = spark.range(9).selectExpr("if(id = 8, raise_error('made up for the test'), id) AS pk")
    with pytest.raises(Exception, match="made up for the test"):
        publish_table(stops, "published_parts", folder)
    assert rows() == [("a",), ("b",)]
    publish_table(spark.createDataFrame([("d", 1)], "pk string, n int"), "published_parts", folder)  # columns may change
    assert rows() == [("d", 1)]
    spark.sql("DROP VIEW published_parts")
