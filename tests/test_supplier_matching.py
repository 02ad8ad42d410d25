"""Matching of vendor records: required quality on the tables, and what must not change the groups."""

import os

import pytest
from pyspark.sql import functions as F

from procura.plans.supplier_matching import matching_quality, supplier_matching, supplier_matching_quality_job
from procura.sources import Tables
from procura.sources.schemas import VENDOR

NAMES = [f.name for f in VENDOR.fields]


def vendors(spark, rows):
    """Vendor records made up for the test, from (source, vendor_id, name, street, city, vat number)."""
    whole = []
    for source, vendor_id, name, street, city, vat in rows:
        row = dict.fromkeys(NAMES) | {"source": source, "vendor_id": vendor_id, "name_1": name, "street": street, "city": city,
                                      "country": f"C{vendor_id[-1]}" if vendor_id.startswith("X") else "DE", "vat_no": vat}
        whole.append(tuple(row[n] for n in NAMES))
    return spark.createDataFrame(whole, VENDOR)


def groups_of(df):
    found = {}
    for row in df.collect():
        found.setdefault(row.supplier_group, set()).add(f"{row.source}|{row.vendor_id}")
        assert row.supplier_group == min(row.supplier_group, f"{row.source}|{row.vendor_id}")
    return sorted(map(sorted, found.values()))


def others(n):
    """Unrelated vendors, so that shared values are rare."""
    return [("EP1", f"X{i}", f"Other{i} Works{i}", f"Far Lane {i}", f"Town{i % 40}", None) for i in range(n)]


def test_who_belongs_together(spark):
    rows = [
        ("EP1", "1", "Acme Tools GmbH", "High Street 1", "Orvik", None), ("EP2", "7", " ACME  TOOLS ", "high street 1", "ORVIK", None),
        ("EQ3", "5", "Acme Tools Ltd.", None, "Orvik", None),                                # street unknown
        ("EP1", "2", "Bolt Works", "Mill Road 2", "Orvik", None), ("EP2", "2", "Bolt Works", "Dock Road 9", "Orvik", None),
        ("EP1", "3", "One-Time Vendor", None, "Orvik", None), ("EP2", "3", "one time vendor", None, "Orvik", None),
        ("EP1", "4", "Carta", "Long Lane 4", "Keldorf", "DE1"), ("EP2", "4", "Carta New", None, None, "DE 1"),
        ("EP1", "6", "Pelican Foods", "Quay 8", "Lowmere", None), ("EP2", "6", "Pelikan Foods", "Quay 8", "Lowmere", None),
        ("EP1", "8", None, None, None, None), ("EP2", "8", None, None, None, None),
    ]
    df = vendors(spark, rows + rows[:2] + others(200))
    found = [g for g in groups_of(supplier_matching(df)) if "|X" not in g[0]]
    assert found == [["EP1|1", "EP2|7", "EQ3|5"], ["EP1|2"], ["EP1|3"], ["EP1|4", "EP2|4"], ["EP1|6", "EP2|6"], ["EP1|8"],
                     ["EP2|2"], ["EP2|3"], ["EP2|8"]]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_required_quality(spark, folder):
    quality = supplier_matching_quality_job(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder)).first()
    assert quality.true_pairs > 50
    assert quality.precision >= 0.9 and quality.recall >= 0.9


def test_ids_case_and_spaces_only_change_labels(spark, sf001):
    vendor = Tables(spark, sf001).vendor
    plain = groups_of(supplier_matching(vendor))
    changed = vendor.withColumns({
        "vendor_id": F.concat(F.lit("N"), F.reverse("vendor_id")), "master_id": F.lit(None).cast("string"), "alt_payee": F.lit("x"),
        "name_1": F.concat(F.lit(" "), F.upper("name_1")), "street": F.lower("street"), "city": F.concat("city", F.lit("  "))})
    back = [sorted(f"{s}|{i[:0:-1]}" for s, i in (r.split("|") for r in g)) for g in groups_of(supplier_matching(changed.orderBy(F.rand())))]
    assert sorted(back) == plain


def test_quality_counts_pairs(spark):
    groups = spark.createDataFrame([("S", str(i), g) for i, g in enumerate("aaabb")], "source string, vendor_id string, supplier_group string")
    masters = spark.createDataFrame([("S", str(i), m) for i, m in enumerate(["m", "m", "n", "n", None])],
                                    "source string, vendor_id string, master_id string")
    row = matching_quality(groups, masters).first()
    assert (row.grouped_pairs, row.true_pairs, row.right_pairs) == (3, 2, 1)
