"""Data-quality jobs: score a dataset, list its issues, count results per plant.

Every scoring job reads the registry once (a small configuration table),
then scores all live controls of all business groups in a single
projection over the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.config import DEFAULT_CONFIG, PurchasingConfig
from procura.functions import join_skip_nulls
from procura.operators import add_null_columns, latest_per_key, null_safe_join, top_per_group
from procura.plans.common import records_of
from procura.plans.contracts import (
    CONTRACT_ITEM_COLUMNS, contract_items, with_parent, with_vendor,
)
from procura.plans.lineage import supplier_lineage_job
from procura.plans.prices import MATERIAL_PRICE_COLUMNS, material_prices, matched_prices
from procura.plans.taxonomy import taxonomy_hierarchy_job
from procura.quality.assertions import (
    assertion_report, expect_equals, expect_in, expect_non_null, expect_primary_key,
)
from procura.quality.registry import business_groups, issue_catalog, live_for_dataset
from procura.quality.rules import contract_rules, price_rules, supplier_rules, taxonomy_rules
from procura.quality.scoring import apply_controls, control_counts, remediation_rows, scored_controls
from procura.session import checkpoint_dir
from procura.sources import Tables, write_snapshot

CONTRACT_DATASET = "contract_agreement"
PRICE_DATASET = "material_price"
SUPPLIER_DATASET = "supplier_lineage"
TAXONOMY_DATASET = "taxonomy_hierarchy"

ORG_COLUMNS = ["plant_code", "plant_name", "bg_name", "division_name", "subdivision_name", "bau_short_name"]
ORG_TYPES = {"source_system": "string", **{c: "string" for c in ORG_COLUMNS}}
DATA_DOMAINS = ("PCL", "INDUSTRIAL", "FINANCE", "SALES", "PURCHASING")
DIMENSIONS = ("CONSISTENCY", "COMPLETENESS", "ACCURACY", "CONFORMITY", "UNIQUENESS")


def resolve_plant(df: DataFrame, plant: DataFrame, attributes: tuple[str, ...] = (
        "plant_name", "bg_name", "division_name", "subdivision_name", "bau_short_name", "bau_activity"),
        how: str = "inner") -> DataFrame:
    """Attach plant attributes by plant code; rows with an unknown plant drop out, or stay if ``how`` is ``left``.

    A plant code held by several systems resolves to the row of the row's
    own system, else to the row of the smallest system, so every row keeps
    exactly one plant. The plant master is a fixed-size table: broadcast.
    """
    default = latest_per_key(plant, ["plant_code"], [F.col("source").asc()]).select(
        "plant_code", *[F.col(a).alias(f"__d_{a}") for a in attributes])
    own = plant.select(F.col("plant_code").alias("__o_code"), F.col("source").alias("__o_source"),
                       F.lit(True).alias("__o_found"), *[F.col(a).alias(f"__o_{a}") for a in attributes])
    located = df.join(F.broadcast(default), "plant_code", how)
    located = located.join(F.broadcast(own), (located["plant_code"] == own["__o_code"])
                           & (located["source"] == own["__o_source"]), "left")
    chosen = {a: F.when(F.col("__o_found"), F.col(f"__o_{a}")).otherwise(F.col(f"__d_{a}"))
              for a in attributes}
    helpers = [c for c in located.columns if c.startswith("__d_") or c.startswith("__o_")]
    return located.withColumns(chosen).drop(*helpers)


def inside_groups(scored: DataFrame, registry: DataFrame) -> DataFrame:
    """Scored rows of business groups that have a switch."""
    return scored.filter(F.col("bg_name").isin(*business_groups(registry)))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where one intermediate feeds several aggregations and joins
    (group statistics joined back, self-joins): each use then scans the
    checkpoint instead of re-running the plan upstream, and the lineage
    (and a lost executor's recomputation) stops there.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _verdict_columns(df: DataFrame) -> list[str]:
    out = []
    for c in scored_controls(df):
        out += [f"{c}_ok", f"{c}_counted"]
    return out


# --- contracts -------------------------------------------------------------------------

def contract_scoring_input(items: DataFrame, plant: DataFrame, vendor: DataFrame, groups: list[str],
                           plant_material: DataFrame | None = None) -> DataFrame:
    """Contract items with plant, parent item, vendor, whether their material is obsolete at the plant, and group statistics.

    Parents are drawn from items at a known plant. Group statistics are taken
    per business group, as each group is scored on its own; rows of groups
    without a registry switch, and of unknown plants, have none, nor is their
    material looked up.
    """
    known_plants = F.broadcast(plant.select("plant_code").distinct())
    located = with_parent(resolve_plant(items, plant, how="left"), items.join(known_plants, "plant_code", "left_semi"))
    located = materialize(with_vendor(located, vendor))
    # Open items per material, vendor, plant and type; material-group spread per
    # material, rolled up from those groups. With whether the material is obsolete, they reach the rows in one join.
    open_keys = ["material", "vendor_id", "plant_code", "doc_type", "bg_name"]
    groups = located.filter(F.col("bg_name").isin(*groups)).groupBy(*open_keys).agg(
        F.count_if(F.col("deleted").isNull()).alias("__open_items"),
        F.min("material_group").alias("__g_min"), F.max("material_group").alias("__g_max"),
        F.count_if(F.col("material_group").isNull()).alias("__g_nulls"), F.count(F.lit(1)).alias("__g_rows"))
    per_material = groups.groupBy("material", "bg_name").agg(
        F.min("__g_min").alias("__mg_min"), F.max("__g_max").alias("__mg_max"),
        F.sum("__g_nulls").alias("__mg_nulls"), F.sum("__g_rows").alias("__rows"))
    stats = null_safe_join(groups.select(*open_keys, "__open_items"), per_material, ["material", "bg_name"])
    if plant_material is None:
        stats = stats.withColumn("is_obsolete_material", F.lit(None).cast("boolean"))
    else:
        obsolete = plant_material.groupBy("plant_code", "material").agg(F.max("is_obsolete_material").alias("is_obsolete_material"))
        # Materials grow with the items: as a broadcast, all of them would take up memory in every task.
        stats = stats.join(obsolete.hint("shuffle_hash"), ["plant_code", "material"], "left")
    return null_safe_join(located, stats, open_keys)


def dq_contract_controls(items: DataFrame, registry: DataFrame, plant: DataFrame, vendor: DataFrame,
                         run_at: dt.datetime | None = None, cfg: PurchasingConfig = DEFAULT_CONFIG,
                         plant_material: DataFrame | None = None) -> DataFrame:
    """Contract items scored against the live contract controls per business group.

    Every item has a row; items that no control applies to have null verdicts.
    ``plant_material`` says which materials are obsolete at which plant; without
    it, none is taken to be.
    """
    groups = business_groups(registry)
    prepared = contract_scoring_input(items, plant, vendor, groups, plant_material)
    live = live_for_dataset(registry, CONTRACT_DATASET, by_group=True, cfg=cfg)
    scored = apply_controls(prepared, live, contract_rules(cfg), "bg_name", run_at)
    item_columns = [c if c != "source" else F.col("source").alias("source_system")
                    for c in CONTRACT_ITEM_COLUMNS if c != "plant_code"]
    return scored.select(*item_columns, *ORG_COLUMNS, *_verdict_columns(scored), "control_run_at")


def dq_contract_remediation(scored: DataFrame, registry: DataFrame,
                            cfg: PurchasingConfig = DEFAULT_CONFIG) -> DataFrame:
    """One issue per contract item and live control with a KO verdict, keyed by ``pk``."""
    return remediation_rows(scored, issue_catalog(registry, CONTRACT_DATASET, True, cfg),
                            CONTRACT_DATASET, "pk", group_column="bg_name")


# --- prices ----------------------------------------------------------------------------

def price_key() -> F.Column:
    """Row key of a price: condition, sequence, system, document, item and validity end."""
    return join_skip_nulls("|", "condition_id", "sequence", "source", "doc_id", "item_id",
                           F.col("valid_to").cast("string"))


def dq_price_controls(prices: DataFrame, registry: DataFrame, plant: DataFrame,
                      run_at: dt.datetime | None = None,
                      cfg: PurchasingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Material prices, located at their plant, scored per business group; others have null verdicts."""
    located = resolve_plant(prices.withColumn("pk", price_key()), plant, how="left")
    live = live_for_dataset(registry, PRICE_DATASET, by_group=True, cfg=cfg)
    scored = apply_controls(located, live, price_rules(cfg), "bg_name", run_at)
    price_columns = [c if c != "source" else F.col("source").alias("source_system")
                     for c in MATERIAL_PRICE_COLUMNS if c != "plant_code"]
    return scored.select("pk", *price_columns, *ORG_COLUMNS, *_verdict_columns(scored), "control_run_at")


def dq_price_remediation(scored: DataFrame, registry: DataFrame,
                         cfg: PurchasingConfig = DEFAULT_CONFIG) -> DataFrame:
    return remediation_rows(scored, issue_catalog(registry, PRICE_DATASET, True, cfg),
                            PRICE_DATASET, "pk", group_column="bg_name")


# --- suppliers and taxonomy ------------------------------------------------------------

def dq_supplier_controls(lineage: DataFrame, registry: DataFrame, taxonomy: DataFrame,
                         run_at: dt.datetime | None = None,
                         cfg: PurchasingConfig = DEFAULT_CONFIG) -> DataFrame:
    """One lineage row per vendor, with its main segment's taxonomy code and status,
    scored against the live supplier controls; organisation columns are null."""
    one = top_per_group(lineage, ["vendor_id"], [F.col(c).asc_nulls_last() for c in lineage.columns])
    segments = taxonomy.select(F.col("segment_code").alias("taxonomy_segment_code"),
                               F.col("segment_status").alias("taxonomy_segment_status")).distinct()
    looked_up = one.join(segments, one["generic_main_segment"] == segments["taxonomy_segment_code"], "left")
    live = live_for_dataset(registry, SUPPLIER_DATASET, by_group=False, cfg=cfg)
    scored = apply_controls(looked_up, live, supplier_rules(cfg), None, run_at)
    return add_null_columns(scored, ORG_TYPES)


def dq_supplier_remediation(scored: DataFrame, registry: DataFrame,
                            cfg: PurchasingConfig = DEFAULT_CONFIG) -> DataFrame:
    return remediation_rows(scored, issue_catalog(registry, SUPPLIER_DATASET, False, cfg),
                            SUPPLIER_DATASET, "vendor_id")


def dq_taxonomy_controls(taxonomy: DataFrame, registry: DataFrame, run_at: dt.datetime | None = None,
                         cfg: PurchasingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Taxonomy segments scored against the live taxonomy controls; organisation columns are null."""
    live = live_for_dataset(registry, TAXONOMY_DATASET, by_group=False, cfg=cfg)
    scored = apply_controls(taxonomy, live, taxonomy_rules(cfg), None, run_at)
    return add_null_columns(scored, ORG_TYPES)


def dq_taxonomy_remediation(scored: DataFrame, registry: DataFrame,
                            cfg: PurchasingConfig = DEFAULT_CONFIG) -> DataFrame:
    return remediation_rows(scored, issue_catalog(registry, TAXONOMY_DATASET, False, cfg),
                            TAXONOMY_DATASET, "segment_code")


# --- assertions on the outputs ---------------------------------------------------------

def scored_assertions(scored: DataFrame, key: str = "pk", required: Sequence[str] = ()) -> DataFrame:
    """Build assertions on a scored table: unique key and columns that must be set."""
    return assertion_report(
        expect_primary_key(scored, [key]),
        expect_non_null(scored, [key, *required]))


def remediation_assertions(issues: DataFrame, dataset: str) -> DataFrame:
    """Build assertions on an issue list: unique ``dq_pk``, its dataset, known domain and dimension."""
    return assertion_report(
        expect_primary_key(issues, ["dq_pk"], "dq_pk_unique"),
        expect_equals(issues, "dataset_name", dataset, "dataset_name_equals"),
        expect_non_null(issues, ["issue"]),
        expect_in(issues, "data_domain", DATA_DOMAINS, "data_domain_in_list"),
        expect_in(issues, "dimension", DIMENSIONS, "dimension_in_list"))


# --- jobs over a folder of input tables ----------------------------------------------

def dq_contract_controls_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return dq_contract_controls(contract_items(t.po_header, t.po_item), t.control_registry, t.plant, t.vendor,
                                plant_material=records_of(t["material_record"], "plant_material", "plant_code", "material", "is_obsolete_material"))


def dq_contract_remediation_job(spark: SparkSession, base: str) -> DataFrame:
    return dq_contract_remediation(dq_contract_controls_job(spark, base), Tables(spark, base).control_registry)


def dq_contract_counts_job(spark: SparkSession, base: str) -> DataFrame:
    scored = dq_contract_controls_job(spark, base)
    return control_counts(inside_groups(scored, Tables(spark, base).control_registry))


def dq_price_controls_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    prices = material_prices(matched_prices(t.condition_item, t.condition_header, t.contract_validity,
                                            t.info_validity, t.po_header, t.po_item, t.vendor))
    return dq_price_controls(prices, t.control_registry, t.plant)


def dq_price_remediation_job(spark: SparkSession, base: str) -> DataFrame:
    return dq_price_remediation(dq_price_controls_job(spark, base), Tables(spark, base).control_registry)


def dq_price_counts_job(spark: SparkSession, base: str) -> DataFrame:
    scored = dq_price_controls_job(spark, base)
    return control_counts(inside_groups(scored, Tables(spark, base).control_registry))


def dq_supplier_controls_job(spark: SparkSession, base: str) -> DataFrame:
    return dq_supplier_controls(supplier_lineage_job(spark, base), Tables(spark, base).control_registry,
                                taxonomy_hierarchy_job(spark, base))


def dq_supplier_remediation_job(spark: SparkSession, base: str) -> DataFrame:
    return dq_supplier_remediation(dq_supplier_controls_job(spark, base), Tables(spark, base).control_registry)


def dq_supplier_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return control_counts(dq_supplier_controls_job(spark, base))


def dq_taxonomy_controls_job(spark: SparkSession, base: str) -> DataFrame:
    return dq_taxonomy_controls(taxonomy_hierarchy_job(spark, base), Tables(spark, base).control_registry)


def dq_taxonomy_remediation_job(spark: SparkSession, base: str) -> DataFrame:
    return dq_taxonomy_remediation(dq_taxonomy_controls_job(spark, base), Tables(spark, base).control_registry)


def dq_taxonomy_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return control_counts(dq_taxonomy_controls_job(spark, base))


def write_scored(scored: DataFrame, out: str, key: str = "pk", required: Sequence[str] = ()) -> None:
    """Write a scored table once its key is unique and the required columns are set."""
    write_snapshot(scored, out, checks=[lambda df: scored_assertions(df, key, required)])


def write_remediation(issues: DataFrame, out: str, dataset: str) -> None:
    """Write an issue list once its assertions pass."""
    write_snapshot(issues, out, checks=[lambda df: remediation_assertions(df, dataset)])


def write_quality(scored: DataFrame, registry: DataFrame, out: str, dataset: str, key: str = "pk",
                  by_group: bool = False, required: Sequence[str] = (),
                  cfg: PurchasingConfig = DEFAULT_CONFIG) -> None:
    """Score once: write ``out/scored``, and from its rows ``out/issues`` and ``out/counts``.

    ``by_group`` is for datasets whose controls are switched per business group.
    """
    write_scored(scored, f"{out}/scored", key, required)
    written = scored.sparkSession.read.schema(scored.schema).parquet(f"{out}/scored")
    issues = remediation_rows(written, issue_catalog(registry, dataset, by_group, cfg), dataset, key,
                              group_column="bg_name" if by_group else None)
    write_remediation(issues, f"{out}/issues", dataset)
    write_snapshot(control_counts(inside_groups(written, registry) if by_group else written), f"{out}/counts")


def live_controls_job(spark: SparkSession, base: str) -> DataFrame:
    from procura.quality.registry import live_controls
    return live_controls(Tables(spark, base).control_registry)
