"""Quality controls: registry reading, rule semantics on hand-written rows, invariants."""

import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import functions as F

from procura.plans.contracts import CONTRACT_ITEM_COLUMNS, contract_items
from procura.quality import jobs as dq
from procura.quality.registry import LiveControl, business_groups, live_for_dataset
from procura.quality.rules import contract_rules, supplier_rules
from procura.quality.scoring import apply_controls, control_counts, scored_controls
from procura.sources import Tables
from procura.sources.schemas import CONTROL_REGISTRY, PLANT, VENDOR

CI_TYPES = {c: "string" for c in CONTRACT_ITEM_COLUMNS}
CI_TYPES.update(valid_from="date", valid_to="date")
CI_SCHEMA = ", ".join(f"{c} {CI_TYPES[c]}" for c in CONTRACT_ITEM_COLUMNS)
GOOD_FROM, GOOD_TO = dt.date(2020, 1, 1), dt.date(2030, 1, 1)


# Contract items, plants, vendors and registry rows below are made up for the test.
def contract_item(pk, **values):
    source, doc_id, item_id = pk.split("|")
    row = dict.fromkeys(CONTRACT_ITEM_COLUMNS)
    row.update(pk=pk, source=source, doc_id=doc_id, item_id=item_id, doc_type="LPA", vendor_id="V1",
               purch_group="10A", payment_terms="Z030", incoterms="DAP_X", valid_from=GOOD_FROM,
               valid_to=GOOD_TO, material=f"M-{pk}", material_group="4100", plant_code="P1", tax_code="V1")
    row.update(values)
    return tuple(row[c] for c in CONTRACT_ITEM_COLUMNS)


def registry_row(name, dataset, status="4 - Live", switches=(True,) * 6):
    return (name, dataset, status, "PURCHASING", f"{name} failed", *switches)


@pytest.fixture
def plants(spark):
    def plant(code, bg, activity):
        return (code, "EP1", f"Plant {code}", bg, "Division", "Subdivision", "SHORT", activity, True, "DE")
    return spark.createDataFrame([plant("P1", "CLM", "Production JIT"), plant("P2", "LGT", "production jit"),
                                  plant("P3", "AFM", "Production JIT")], PLANT)


@pytest.fixture
def vendors(spark):
    def vendor(vendor_id, group, block_function=None):
        row = dict.fromkeys(f.name for f in VENDOR.fields)
        row.update(source="EP1", vendor_id=vendor_id, account_group=group, block_function=block_function)
        return tuple(row[f.name] for f in VENDOR.fields)
    return spark.createDataFrame([vendor("V1", "Z007"), vendor("V2", "Z001", "01")], VENDOR)


def score_contracts(spark, rows, plants, vendors):
    items = spark.createDataFrame(rows, CI_SCHEMA)
    registry = spark.createDataFrame(
        [registry_row(name, "contract_agreement") for name in contract_rules()], CONTROL_REGISTRY)
    scored = dq.dq_contract_controls(items, registry, plants, vendors, run_at=dt.datetime(2025, 1, 1))
    return {r.pk: r.asDict() for r in scored.collect()}


def test_contract_rules_on_edge_rows(spark, plants, vendors):
    rows = [
        contract_item("EP1|A|10", incoterms=""),
        contract_item("EP1|A|20", incoterms="_"),
        contract_item("EP1|A|30", valid_from=dt.date(1990, 1, 1)),
        contract_item("EP1|A|40", valid_from=dt.date(1990, 1, 2)),
        contract_item("EP1|A|50", valid_from=None),
        # parent comparison: a contract, and agreement items calling it off
        contract_item("EP1|K|10", doc_type="ZRA", tax_code=None, deleted="S"),
        contract_item("EP1|B|10", parent_doc="K", parent_item="10", tax_code=None, deleted="L"),
        contract_item("EP1|B|20", parent_doc="K", parent_item="10", tax_code="V1"),
        # open item uniqueness: two open and one deleted item in one group
        contract_item("EP1|C|10", material="MU", material_group="1501"),
        contract_item("EP1|C|20", material="MU", material_group="1501"),
        contract_item("EP1|C|30", material="MU", material_group="1501", deleted="L"),
        # one material, two material groups, in one business group / across two
        contract_item("EP1|D|10", material="MG1", material_group="1501"),
        contract_item("EP1|D|20", material="MG1", material_group="1502", vendor_id="V2"),
        contract_item("EP1|E|10", material="MG2", material_group="1501"),
        contract_item("EP1|E|20", material="MG2", material_group="1502", plant_code="P2"),
        # intercompany: deleted item out of scope, unknown vendor KO
        contract_item("EP1|F|10", deleted="X"),
        contract_item("EP1|F|20", vendor_id="V9"),
        # rows of a business group without a switch have no verdict
        contract_item("EP1|G|10", plant_code="P3"),
    ]
    s = score_contracts(spark, rows, plants, vendors)

    def ok(pk, name):
        return s[pk][f"contract_{name}_ok"]

    assert (ok("EP1|A|10", "incoterms_completeness"), ok("EP1|A|20", "incoterms_completeness")) == (0, 1)
    assert [ok(f"EP1|A|{i}", "valid_from_accuracy") for i in (30, 40, 50)] == [0, 1, 0]
    assert ok("EP1|K|10", "parent_tax_consistency") is None
    assert ok("EP1|B|10", "parent_tax_consistency") == 1
    assert ok("EP1|B|20", "parent_tax_consistency") == 0
    assert ok("EP1|A|10", "parent_tax_consistency") == 0          # no parent: tax code against null
    assert ok("EP1|B|10", "parent_deletion_consistency") == 1      # 'L' against 'S'
    assert ok("EP1|B|20", "parent_deletion_consistency") == 0      # open against deleted
    assert [ok(f"EP1|C|{i}", "open_item_uniqueness") for i in (10, 20, 30)] == [0, 0, 0]
    assert [ok(f"EP1|D|{i}", "material_group_consistency") for i in (10, 20)] == [0, 0]
    assert [ok(f"EP1|E|{i}", "material_group_consistency") for i in (10, 20)] == [1, 1]
    assert ok("EP1|D|20", "vendor_block_consistency") == 0
    assert ok("EP1|F|10", "intercompany_consistency") is None
    assert ok("EP1|F|20", "intercompany_consistency") == 0
    assert ok("EP1|A|10", "intercompany_consistency") == 1
    assert ok("EP1|E|20", "production_plant_consistency") == 0     # activity text is case-sensitive
    assert ok("EP1|G|10", "incoterms_completeness") is None


def test_group_switch_turns_a_control_off_for_that_group(spark, plants, vendors):
    items = spark.createDataFrame([contract_item("EP1|A|10", incoterms=""),
                                   contract_item("EP1|A|20", incoterms="", plant_code="P2")], CI_SCHEMA)
    registry = spark.createDataFrame([
        registry_row("contract_incoterms_completeness", "contract_agreement",
                     switches=(True, False, None, False, False, False)),
        registry_row("contract_valid_to_accuracy", "contract_agreement", switches=(False,) * 6),
    ], CONTROL_REGISTRY)
    scored = dq.dq_contract_controls(items, registry, plants, vendors)
    got = {r.pk: (r.contract_incoterms_completeness_ok, r.contract_incoterms_completeness_counted)
           for r in scored.collect()}
    assert got == {"EP1|A|10": (0, 1), "EP1|A|20": (None, None)}
    assert "contract_valid_to_accuracy_ok" not in scored.columns


def test_supplier_exemptions_and_segment_rule(spark):
    rows = [
        ("v1", None, "One-Time Vendor", None, "Valid", "Valid", "S1"),
        ("v2", "", "Acme", None, "Valid", "Valid", "S1"),
        ("v3", None, "Acme", None, "Valid", "Valid", "S1"),
        ("v4", "x", "Acme", None, "Invalid", "Valid", "S1"),
        ("v5", "x", "Acme", None, "Invalid", "Invalid", "S1"),
        ("v6", "x", "Acme", None, None, "Valid", None),
    ]
    df = spark.createDataFrame(rows, "vendor_id string, vendor_city string, vendor_name_1 string, "
                                     "vendor_blocked string, taxonomy_segment_status string, "
                                     "ultimate_status string, taxonomy_segment_code string")
    live = [LiveControl("supplier_city_completeness", None), LiveControl("supplier_segment_consistency", None)]
    got = {r.vendor_id: (r.supplier_city_completeness_ok, r.supplier_segment_consistency_ok)
           for r in apply_controls(df, live, supplier_rules()).collect()}
    assert [got[v][0] for v in ("v1", "v2", "v3")] == [1, 1, 0]
    assert [got[v][1] for v in ("v4", "v5", "v6")] == [0, 1, 0]


@pytest.fixture(scope="module")
def contract_scores(spark, sf001):
    t = Tables(spark, sf001)
    scored = dq.dq_contract_controls(contract_items(t.po_header, t.po_item), t.control_registry, t.plant,
                                     t.vendor, run_at=dt.datetime(2025, 1, 1)).cache()
    return t, scored


def test_issues_equal_ko_verdicts_and_counts_add_up(contract_scores):
    t, scored = contract_scores
    controls = scored_controls(scored)
    ko = sum(scored.filter(F.col(f"{c}_ok") == 0).count() for c in controls)
    issues = dq.dq_contract_remediation(scored, t.control_registry)
    assert issues.count() == ko
    assert issues.select("dq_pk").distinct().count() == ko
    assert issues.filter(F.col("issue").isNull()).count() == 0
    counts = control_counts(scored)
    assert counts.filter(F.col("ok_lines") + F.col("ko_lines") != F.col("controlled_lines")).count() == 0
    assert counts.agg(F.sum("ko_lines")).first()[0] == ko


def test_single_pass_equals_union_of_groups(contract_scores, spark, sf001):
    t, scored = contract_scores
    prepared = dq.contract_scoring_input(contract_items(t.po_header, t.po_item), t.plant, t.vendor, business_groups(t.control_registry))
    scored = dq.inside_groups(scored, t.control_registry)
    live = live_for_dataset(t.control_registry, "contract_agreement", by_group=True)
    rules = contract_rules()
    parts = []
    for group in sorted({g for c in live for g in c.groups}):
        enabled = [LiveControl(c.name, None) for c in live if group in c.groups]
        part = apply_controls(prepared.filter(F.col("bg_name") == group), enabled, rules,
                              run_at=dt.datetime(2025, 1, 1))
        parts.append(part)
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    controls = scored_controls(scored)
    cols = ["pk", *[f"{c}_ok" for c in controls]]
    assert sorted(map(tuple, union.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, scored.select(*cols).collect()), key=repr)
    # the data exercises OK, KO and out-of-scope verdicts
    seen = set()
    for c in controls:
        seen |= {r[0] for r in scored.select(f"{c}_ok").distinct().collect()}
    assert {0, 1, None} <= seen


def test_contract_scoring_matches_brute_force(contract_scores):
    import re
    from collections import defaultdict

    t, scored = contract_scores
    # Registry read in plain Python: live when the trimmed status starts with "<n> -" and n > 3.
    enabled = defaultdict(set)
    for r in t.control_registry.filter(F.col("dataset") == "contract_agreement").collect():
        m = re.match(r"^([0-9]+)\s*-", (r.implementation_status or "").strip())
        if m and int(m.group(1)) > 3:
            for g in ("clm", "lgt", "sea", "ele", "int", "pwt"):
                if r[f"bg_{g}"]:
                    enabled[r.control_name].add(g.upper())
    rows = scored.select("pk", "bg_name", "material", "material_group", "vendor_id", "plant_code", "doc_type",
                         "deleted", "incoterms", "valid_from", "valid_to", *[f"{c}_ok" for c in scored_controls(scored)]
                         ).collect()
    open_items, groups_of_material = defaultdict(int), defaultdict(set)
    for r in rows:
        if r.deleted is None:
            open_items[(r.material, r.vendor_id, r.plant_code, r.doc_type, r.bg_name)] += 1
        groups_of_material[(r.material, r.bg_name)].add(r.material_group)

    expected = {
        "contract_open_item_uniqueness": lambda r: int(
            open_items[(r.material, r.vendor_id, r.plant_code, r.doc_type, r.bg_name)] <= 1),
        "contract_material_group_consistency": lambda r: int(
            r.material is not None and len(groups_of_material[(r.material, r.bg_name)]) == 1),
        "contract_incoterms_completeness": lambda r: int(r.incoterms != ""),
        "contract_valid_to_accuracy": lambda r: int(r.valid_to is not None and r.valid_to < dt.date(2100, 12, 31)),
    }
    checked = 0
    for name, rule in expected.items():
        if f"{name}_ok" not in scored.columns:
            continue
        for r in rows:
            want = rule(r) if r.bg_name in enabled[name] else None
            assert r[f"{name}_ok"] == want, (name, r.pk)
            checked += 1
    assert checked > 0


def test_price_scoring_matches_brute_force(spark, sf001):
    import re
    from collections import defaultdict

    t = Tables(spark, sf001)
    scored = dq.dq_price_controls_job(spark, sf001).cache()
    enabled = defaultdict(set)
    for r in t.control_registry.filter(F.col("dataset") == "material_price").collect():
        m = re.match(r"^([0-9]+)\s*-", (r.implementation_status or "").strip())
        if m and int(m.group(1)) > 3:
            for g in ("clm", "lgt", "sea", "ele", "int", "pwt"):
                if r[f"bg_{g}"]:
                    enabled[r.control_name].add(g.upper())
    rules = {
        "price_unit_completeness": lambda r: int(r.unit is not None and r.unit != ""),
        "price_base_unit_completeness": lambda r: int(r.base_unit is not None and r.base_unit != ""),
        "price_valid_from_accuracy": lambda r: int(r.valid_from is not None
                                                   and dt.date(1990, 1, 1) < r.valid_from < dt.date(2100, 12, 31)),
    }
    rows = scored.collect()
    assert rows
    for name, rule in rules.items():
        for r in rows:
            want = rule(r) if r.bg_name in enabled[name] else None
            assert r[f"{name}_ok"] == want, (name, r.pk)
            assert r[f"{name}_counted"] == (None if want is None else 1)


def test_every_contract_item_has_a_row_and_new_groups_are_scored(spark, odd):
    tables = Tables(spark, odd)
    items = contract_items(tables.po_header, tables.po_item)
    registry = tables.control_registry
    scored = dq.dq_contract_controls(items, registry, tables.plant, tables.vendor)
    assert scored.count() == items.count()
    verdicts = [c for c in scored.columns if c.endswith("_ok")]
    with_afm = dq.dq_contract_controls(items, registry.withColumn("bg_afm", F.lit(True)), tables.plant, tables.vendor)
    scored_afm = F.col("bg_name").eqNullSafe("AFM") & F.greatest(*[F.col(c).isNotNull() for c in verdicts])
    assert scored.filter(scored_afm).count() == 0 < with_afm.filter(scored_afm).count() == with_afm.filter("bg_name = 'AFM'").count()


# What each taxonomy control looks at.
TAXONOMY_COLUMNS = {
    "taxonomy_segment_name_completeness": "segment_name",
    "taxonomy_subcommodity_ref_completeness": "subcommodity_ref",
    "taxonomy_portfolio_ref_completeness": "portfolio_ref",
    "taxonomy_raw_material_completeness": "is_raw_material",
    "taxonomy_valid_from_completeness": "valid_from",
    "taxonomy_valid_to_completeness": "valid_to",
    "taxonomy_segment_status_completeness": "segment_status",
    "taxonomy_subcommodity_code_completeness": "subcommodity_code",
    "taxonomy_subcommodity_name_completeness": "subcommodity_name",
    "taxonomy_commodity_ref_completeness": "commodity_ref",
    "taxonomy_subcommodity_status_completeness": "subcommodity_status",
    "taxonomy_commodity_code_completeness": "commodity_code",
    "taxonomy_commodity_name_completeness": "commodity_name",
    "taxonomy_portfolio_code_completeness": "portfolio_code",
    "taxonomy_portfolio_name_completeness": "portfolio_name",
    "taxonomy_system_code_conformity": "system_segment_code",
}


@pytest.fixture
def segments(spark):
    """A full segment ``ok``, and for each control one that lacks only the control's column."""
    columns = sorted(TAXONOMY_COLUMNS.values())
    rows = [("ok", *["123456"] * len(columns))]
    rows += [(name, *[None if c == column else "123456" for c in columns]) for name, column in TAXONOMY_COLUMNS.items()]
    rows.append(("short", *["12345"] * len(columns)))
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ["segment_code", *columns]))


@pytest.mark.parametrize("name", ["taxonomy", "supplier"])
def test_supplier_and_taxonomy_issues_equal_ko_verdicts(spark, sf001, name):
    controls = getattr(dq, f"dq_{name}_controls_job")(spark, sf001).cache()
    assert controls.count() > 0
    issues = getattr(dq, f"dq_{name}_remediation_job")(spark, sf001)
    counts = getattr(dq, f"dq_{name}_counts_job")(spark, sf001)
    ko = sum(controls.filter(F.col(f"{c}_ok") == 0).count() for c in scored_controls(controls))
    assert ko > 0
    assert issues.count() == ko == counts.agg(F.sum("ko_lines")).first()[0]
    assert counts.filter(F.col("plant_code").isNotNull()).count() == 0
