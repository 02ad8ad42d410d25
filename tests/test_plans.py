"""Plan shape: native expressions only, no pair-producing joins, and scoring that
reads the data once however many controls are live."""

import contextlib
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from procura.plans import contracts, items, prices
from procura.plans.common import current_items
from procura.plans.contracts import contract_items
from procura.quality import jobs as dq
from procura.quality.rules import contract_rules
from procura.sources import Tables
from procura.sources.schemas import CONTROL_REGISTRY

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [
    contracts.contract_items_job, contracts.maverick_spend_job,
    prices.material_prices_job, prices.price_compliance_job, items.po_item_reference_check_job,
    items.heavy_hitter_materials_job, dq.dq_price_controls_job,
])
def test_no_python_udf_or_pair_join(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert not [op for op in FORBIDDEN if op in text]


def test_scans_do_not_grow_with_live_controls_or_groups(spark, sf001):
    t = Tables(spark, sf001)
    names = sorted(contract_rules())
    # Controls that need group statistics or the parent item are always kept, so the
    # variants differ only in plain row-level controls and in the groups switched on.
    joined = ["contract_open_item_uniqueness", "contract_material_group_consistency",
              "contract_parent_tax_consistency", "contract_vendor_block_consistency"]

    def scans(chosen, switches):
        registry = spark.createDataFrame(
            [(name, "contract_agreement", "4 - Live", "PURCHASING", "issue", *switches) for name in chosen],
            CONTROL_REGISTRY)
        scored = dq.dq_contract_controls(contract_items(t.po_header, t.po_item), registry, t.plant, t.vendor,
                                         run_at=dt.datetime(2025, 1, 1))
        issues = dq.dq_contract_remediation(scored, registry)
        return plan_text(scored).count("Scan "), plan_text(issues).count("Scan ")

    one_group = (True, False, False, False, False, False)
    all_groups = (True,) * 6
    assert scans(joined, one_group) == scans(names, one_group) == scans(names, all_groups)


def test_lines_of_a_hot_vendor_are_split(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}
    before = {name: spark.conf.get(name, None) for name in settings}
    vendor_id = F.when(F.col("id") % 2 == 0, "hot").otherwise(F.concat(F.lit("V"), F.col("id") % 500))
    source = F.when(F.col("id") % 10 == 0, "EP2").otherwise("EP1")
    lines = spark.range(0, 200_000, 1, 8).select("id", source.alias("source"), vendor_id.alias("vendor_id"))
    vendor = lines.select("source", "vendor_id", *[F.lit(None).cast("string").alias(c) for c in (
        "account_group", "posting_block", "purchasing_block", "block_function")]).where("id < 1000")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = contracts.with_vendor(lines, vendor)
        rows = joined.toPandas()
        plan = plan_text(joined)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert len(rows) == rows["id"].nunique() == 200_000 and rows["__has_vendor"].all()
    assert "skew=true" in plan


def test_items_without_a_parent_are_spread_over_tasks(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        columns = ["tax_code", "incoterms", "payment_terms", "deleted", "shipping", "self_billing"]
        items = spark.range(400).select(
            F.lit("EP1").alias("source"), F.col("id").cast("string").alias("doc_id"), F.lit("10").alias("item_id"),
            F.when(F.col("id") % 100 == 1, "0").alias("parent_doc"), F.when(F.col("id") % 100 < 2, "10").alias("parent_item"),
            *[F.lit("x").alias(c) for c in columns])
        joined = contracts.with_parent(items)
        assert joined.where("parent_exists").count() == 4
        assert max(r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()) < 400 * 0.9
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_items_are_dealt_before_their_versions_are_sorted(spark, sf001):
    tree = current_items(Tables(spark, sf001).po_item)._jdf.queryExecution().executedPlan().toString()
    shuffle = tree.index("Exchange hashpartitioning")
    assert "Sort" in tree[:shuffle] and "Sort" not in tree[shuffle:]
    assert tree.count("Exchange") == 1


def test_contract_scoring_broadcasts_no_table_that_grows(spark, sf001, monkeypatch):
    monkeypatch.setattr(dq, "materialize", lambda df: df)
    t = Tables(spark, sf001)
    materials = spark.range(100).select(F.col("id").cast("string").alias("plant_code"), F.col("id").cast("string").alias("material"),
                                        F.lit(True).alias("is_obsolete_material"))
    prepared = dq.contract_scoring_input(contract_items(t.po_header, t.po_item), t.plant, t.vendor, ["CLM"], materials)
    text = plan_text(prepared)
    for keys in (r"source#\d+, vendor_id#\d+", r"plant_code#\d+, material#\d+"):
        joins = re.findall(rf"\) (\w+)[^\n]*\nLeft keys \[2\]: \[{keys}\]", text)
        assert joins and set(joins) == {"ShuffledHashJoin"}
