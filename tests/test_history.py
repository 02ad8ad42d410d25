"""History of items: any order of loads ends in the table that follows from the definition."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from procura.plans.history import HISTORY_COLUMNS, VALUES, item_history, load_versions, read_history
from procura.sources import Tables
from procura.sources.schemas import PO_ITEM

NAMES = [f.name for f in PO_ITEM.fields]


def made_up_versions(seed):
    """Item versions made up for the test: few values, so that many do not differ from the one before."""
    choose = random.Random(seed)
    rows = []
    for doc in range(40):
        for at in choose.sample(range(20), choose.randint(1, 8)):
            row = dict.fromkeys(NAMES)
            row.update(source="EP1", doc_id=f"45{doc * 3001:08d}", item_id="00010", item_category="0", price_unit=1,
                       extracted_at=dt.datetime(2024, 1, 1 + at), deleted=choose.choice([None, None, "L"]),
                       short_text=choose.choice([None, "", "a"]), net_price=Decimal("1.00"))
            rows.append(tuple(row[n] for n in NAMES))
    return rows


def brute_force(rows):
    items = {}
    for row in set(rows):
        row = dict(zip(NAMES, row))
        items.setdefault((row["source"], row["doc_id"], row["item_id"]), []).append(row)
    out = []
    for versions in items.values():
        versions.sort(key=lambda r: r["extracted_at"])
        periods = []
        for before, row in zip([None, *versions], versions):
            changed = sorted(c for c in VALUES if before and before[c] != row[c])
            if before is None or changed:
                periods.append((row, changed))
        for n, (row, changed) in enumerate(periods):
            until = periods[n + 1][0]["extracted_at"] if n + 1 < len(periods) else None
            row = {**row, "version": n + 1, "valid_from": row["extracted_at"], "valid_to": until, "is_current": until is None,
                   "changed_columns": changed}
            out.append(tuple(row[c] for c in HISTORY_COLUMNS))
    return sorted(out, key=repr)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_loads_gives_the_same_history(spark, tmp_path, seed):
    rows = made_up_versions(seed)
    shuffled = random.Random(seed).sample(rows, len(rows))
    third = len(rows) // 3
    loads = [shuffled[:third], shuffled[third:2 * third] + shuffled[:9], shuffled[2 * third:], shuffled[:third]]
    for load in loads:
        load_versions(spark.createDataFrame(load + load[:3], PO_ITEM), str(tmp_path))
    assert rows_of(read_history(spark, str(tmp_path))) == brute_force(rows)


def test_a_load_that_broke_off_is_completed_by_the_next_run(spark, tmp_path, monkeypatch):
    rows = made_up_versions(3)
    load_versions(spark.createDataFrame(rows[:50], PO_ITEM), str(tmp_path))
    rest = spark.createDataFrame(rows[50:], PO_ITEM)

    def stop(*_):
        raise RuntimeError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr("procura.plans.history.item_history", stop)
        with pytest.raises(RuntimeError, match="made up"):
            load_versions(rest, str(tmp_path))
    assert rows_of(read_history(spark, str(tmp_path))) == brute_force(rows[:50])
    load_versions(rest, str(tmp_path))
    assert rows_of(read_history(spark, str(tmp_path))) == brute_force(rows)


def test_a_load_leaves_other_documents_alone(spark, tmp_path):
    rows = made_up_versions(4)
    load_versions(spark.createDataFrame(rows, PO_ITEM), str(tmp_path))
    files = {p: p.stat().st_mtime_ns for p in (tmp_path / "history").rglob("*.parquet")}
    last = [r for r in rows if r[NAMES.index("doc_id")] == max(r[NAMES.index("doc_id")] for r in rows)]
    load_versions(spark.createDataFrame(last, PO_ITEM), str(tmp_path))
    kept = [p for p, at in files.items() if p.exists() and p.stat().st_mtime_ns == at]
    assert len(files) - len(kept) == 1


def test_current_periods_hold_the_current_items(spark, odd):
    items = Tables(spark, odd).po_item
    current = item_history(items).where("is_current")
    latest = items.groupBy("source", "doc_id", "item_id").agg(F.max("extracted_at"))
    assert current.count() == latest.count()


def test_rows_dealt_by_document_do_not_move_again(spark, odd):
    items = Tables(spark, odd).po_item.withColumn("documents", F.substring("doc_id", 1, 6))
    plan = item_history(items.repartition("documents"), ["documents"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
