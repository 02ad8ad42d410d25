"""Writers of curated tables, and the command-line runner."""

import pytest
from pyspark.sql import functions as F
from procura.plans import items, prices


def test_price_tables_split_the_matched_prices(spark, sf001, tmp_path):
    material, info = str(tmp_path / "material"), str(tmp_path / "info")
    prices.write_prices(spark, sf001, material, info)
    written_material = spark.read.parquet(material)
    written_info = spark.read.parquet(info)
    assert written_material.columns == prices.MATERIAL_PRICE_COLUMNS
    assert written_info.columns == prices.INFO_RECORD_PRICE_COLUMNS
    matched = prices.matched_prices_job(spark, sf001).select(*prices.INFO_RECORD_PRICE_COLUMNS).distinct()
    both = written_material.select(*prices.INFO_RECORD_PRICE_COLUMNS).unionByName(written_info).distinct()
    assert both.count() == matched.count() == written_material.count() + written_info.count()
    overlap = written_material.select(*prices.INFO_RECORD_PRICE_COLUMNS).intersect(written_info)
    assert overlap.count() == 0


def test_reference_check_splits_current_items(spark, sf001, tmp_path):
    quarantine, clean = str(tmp_path / "quarantine"), str(tmp_path / "clean")
    items.write_item_reference_check(spark, sf001, quarantine, clean)
    bad = spark.read.parquet(quarantine)
    good = spark.read.parquet(clean)
    current = items.po_item_current_job(spark, sf001)
    assert bad.count() + good.count() == current.count()
    assert bad.filter(F.size("reasons") == 0).count() == 0
    assert bad.count() == items.po_item_reference_check_job(spark, sf001).count()
