"""Contract and scheduling-agreement items, their checks and derived reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.config import DEFAULT_CONFIG, PurchasingConfig
from procura.functions import (
    filled, is_blocked, join_skip_nulls, strip_zeros_if_digits, validity_status, verdict,
)
from procura.operators import attach_group_stats, count_covering_intervals
from procura.plans.common import DOC_KEY, ITEM_KEY, current_items, headers_of_types, one_per_vendor, order_headers
from procura.quality.assertions import assertion_report, expect_non_null, expect_primary_key
from procura.sources import Tables, write_snapshot

CONTRACT_ITEM_COLUMNS = [
    "pk", "source", "doc_id", "item_id", "doc_type", "vendor_id", "purch_group", "payment_terms",
    "incoterms", "valid_from", "valid_to", "material", "material_id", "material_group",
    "plant_code", "item_category", "deleted", "tax_code", "shipping", "self_billing",
    "parent_doc", "parent_item", "status",
]

_HEADER_COLUMNS = ["source", "doc_id", "doc_type", "vendor_id", "purch_group", "payment_terms",
                   "incoterms_1", "incoterms_2", "valid_from", "valid_to"]


def contract_items(po_header: DataFrame, po_item: DataFrame, as_of: dt.date | None = None,
                   cfg: PurchasingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Current items of contracts and scheduling agreements with header terms.

    ``status`` is active when ``as_of`` lies within the header validity (both
    ends inclusive, both set) and the item is not deleted. ``material_id``
    is plant and material (all-digit materials unpadded) joined by '_'.
    """
    as_of = as_of or cfg.as_of
    headers = headers_of_types(po_header, cfg.agreement_types, _HEADER_COLUMNS)
    items = current_items(po_item.join(headers.select(*DOC_KEY), DOC_KEY, "left_semi"))
    joined = headers.join(items, DOC_KEY, "inner")
    return joined.select(
        join_skip_nulls("|", "source", "doc_id", "item_id").alias("pk"),
        "source", "doc_id", "item_id", "doc_type", "vendor_id", "purch_group", "payment_terms",
        join_skip_nulls("_", "incoterms_1", "incoterms_2").alias("incoterms"),
        "valid_from", "valid_to", "material",
        join_skip_nulls("_", "plant_code", strip_zeros_if_digits("material")).alias("material_id"),
        "material_group", "plant_code", "item_category", "deleted", "tax_code", "shipping",
        "self_billing", "parent_doc", "parent_item",
        validity_status("valid_from", "valid_to", "deleted", as_of, cfg.active_label,
                        cfg.inactive_label).alias("status"))


def contract_completeness_checks(items: DataFrame) -> DataFrame:
    """Material group, incoterms, payment terms and both validity dates are present."""
    return items.select(
        "pk", verdict(filled("material_group")).alias("material_group_ok"),
        verdict(F.col("incoterms") != "").alias("incoterms_ok"),
        verdict(filled("payment_terms")).alias("payment_terms_ok"),
        verdict(F.col("valid_to").isNotNull()).alias("valid_to_ok"),
        verdict(F.col("valid_from").isNotNull()).alias("valid_from_ok"))


def contract_date_accuracy_checks(items: DataFrame, cfg: PurchasingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Validity dates inside plausible bounds (exclusive); the end has no lower bound."""
    floor, ceiling = F.lit(cfg.date_floor), F.lit(cfg.date_ceiling)
    return items.select(
        "pk", verdict((F.col("valid_from") > floor) & (F.col("valid_from") < ceiling)).alias("valid_from_ok"),
        verdict(F.col("valid_to") < ceiling).alias("valid_to_ok"))


def contract_tax_and_group_checks(items: DataFrame, placeholder_group: str = "150101") -> DataFrame:
    """Self-billing items need a tax code; the placeholder material group is not allowed."""
    no_self_billing = ~F.col("self_billing").eqNullSafe(F.lit("X"))
    return items.select(
        "pk", verdict(no_self_billing | filled("tax_code")).alias("self_billing_tax_ok"),
        verdict(~F.col("material_group").eqNullSafe(F.lit(placeholder_group))).alias("material_group_ok"))


def with_parent(items: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Each contract item with its parent contract item's values as ``parent_<column>``.

    The parent has the item's source and the item's parent document and
    item; when it does not exist every parent value is null. Parents are sought
    ``among`` the given items, by default the same ones.
    """
    compared = ["tax_code", "incoterms", "payment_terms", "deleted", "shipping", "self_billing"]
    parents = (items if among is None else among).select(
        F.col("source").alias("__p_source"), F.col("doc_id").alias("__p_doc"),
        F.col("item_id").alias("__p_item"), F.lit(True).alias("parent_exists"),
        *[F.col(c).alias(f"parent_{c}") for c in compared])
    # Most items have no parent. Their own document stands in for it, so that they do not all meet in one task;
    # without an item number they match nothing.
    has_parent = items["parent_doc"].isNotNull() & items["parent_item"].isNotNull()
    cond = ((items["source"] == parents["__p_source"])
            & (F.when(has_parent, items["parent_doc"]).otherwise(items["doc_id"]) == parents["__p_doc"])
            & (F.when(has_parent, items["parent_item"]) == parents["__p_item"]))
    return items.join(parents, cond, "left").drop("__p_source", "__p_doc", "__p_item")


def contract_parent_consistency_checks(items: DataFrame, cfg: PurchasingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Scheduling-agreement items compared with the contract item they call off."""
    joined = with_parent(items)
    skip = F.col("doc_type") == cfg.contract_type

    def same(c: str) -> F.Column:
        return verdict(F.col(c).eqNullSafe(F.col(f"parent_{c}")), skip)

    deletion = F.col("deleted").isNull() == F.col("parent_deleted").isNull()
    return joined.select(
        "pk", "doc_type", same("tax_code").alias("tax_ok"), same("incoterms").alias("incoterms_ok"),
        same("payment_terms").alias("payment_terms_ok"), verdict(deletion, skip).alias("deletion_ok"),
        same("shipping").alias("shipping_ok"), same("self_billing").alias("self_billing_ok"))


def contract_open_item_uniqueness(items: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """At most one open (undeleted) item per material, vendor, plant and document type;
    every item of a failing group fails. Null values group together."""
    keys = ["material", "vendor_id", "plant_code", "doc_type", *extra_keys]
    stats = attach_group_stats(items, keys, {"__open_items": F.count_if(F.col("deleted").isNull())})
    return stats.select("pk", verdict(F.col("__open_items") <= 1).alias("uniqueness_ok"))


def material_group_stats(items: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per material: whether all its items carry one material group (null is a value)."""
    keys = ["material", *extra_keys]
    stats = {"__mg_min": F.min("material_group"), "__mg_max": F.max("material_group"),
             "__mg_nulls": F.count_if(F.col("material_group").isNull()), "__rows": F.count(F.lit(1))}
    return attach_group_stats(items, keys, stats)


def one_material_group() -> F.Column:
    single_value = (F.col("__mg_nulls") == 0) & (F.col("__mg_min") == F.col("__mg_max"))
    all_null = F.col("__mg_nulls") == F.col("__rows")
    return F.col("material").isNotNull() & (single_value | all_null)


def contract_material_group_consistency(items: DataFrame) -> DataFrame:
    """All contract items of a material share one material group; null materials fail.

    Per-material minimum, maximum and null count are map-side combinable,
    so a material holding a large share of the items costs no single task.
    """
    return material_group_stats(items).select("pk", verdict(one_material_group()).alias("consistency_ok"))


def with_vendor(items: DataFrame, vendor: DataFrame) -> DataFrame:
    """Attach the vendor record of the item's source and header vendor.

    Vendors grow with the items. Their compressed files look small enough to
    broadcast long before the table is, so each task is dealt its own vendors.
    """
    v = one_per_vendor(vendor, ["source", "vendor_id", "account_group", "posting_block", "purchasing_block",
                                "block_function"]) \
        .withColumn("__vendor_blocked", is_blocked()).withColumn("__has_vendor", F.lit(True)) \
        .drop("posting_block", "purchasing_block", "block_function")
    return items.join(v.hint("shuffle_hash"), ["source", "vendor_id"], "left")


def intercompany_match(cfg: PurchasingConfig = DEFAULT_CONFIG) -> F.Column:
    internal_vendor = F.col("account_group") == cfg.intercompany_account_group
    internal_group = F.col("purch_group") == cfg.intercompany_purch_group
    return (F.col("account_group").isNotNull() & F.col("purch_group").isNotNull()
            & (internal_vendor == internal_group))


def contract_vendor_checks(items: DataFrame, vendor: DataFrame,
                           cfg: PurchasingConfig = DEFAULT_CONFIG) -> DataFrame:
    """No blocked vendors on open items; intercompany purchasing group matches the
    vendor's intercompany account group."""
    joined = with_vendor(items, vendor)
    deleted = F.col("deleted").isNotNull()
    block_ok = F.col("__has_vendor").isNull() | ~F.col("__vendor_blocked") | deleted
    return joined.select(
        "pk", verdict(block_ok).alias("vendor_block_ok"),
        verdict(intercompany_match(cfg), deleted).alias("intercompany_ok"))


def production_plants(plant: DataFrame, cfg: PurchasingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Plant codes with at least one production activity row (a fixed-size table)."""
    return (plant.groupBy("plant_code")
            .agg(F.max(F.coalesce(F.col("bau_activity").isin(*cfg.production_activities),
                                  F.lit(False))).alias("__production")))


def contract_production_plant_check(items: DataFrame, plant: DataFrame,
                                    cfg: PurchasingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Open contract items must belong to a production plant."""
    joined = items.join(F.broadcast(production_plants(plant, cfg)), "plant_code", "left")
    return joined.select("pk", verdict(F.col("__production"), F.col("deleted").isNotNull())
                         .alias("production_ok"))


def contract_items_assertions(items: DataFrame, plant: DataFrame) -> DataFrame:
    """Primary key and required plant attributes of contract items joined to their plants."""
    joined = items.join(F.broadcast(plant.select("plant_code", "plant_name", "bg_name",
                                                 "division_name", "subdivision_name")),
                        "plant_code", "inner")
    return assertion_report(
        expect_primary_key(joined, ["pk"]),
        expect_non_null(joined, ["plant_name", "bg_name", "division_name", "subdivision_name"]))


def expiring_contracts(items: DataFrame, as_of: dt.date | None = None,
                       cfg: PurchasingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Active contract items whose validity ends within the horizon after ``as_of``."""
    as_of = as_of or cfg.as_of
    on = F.lit(as_of)
    return (items.filter((F.col("status") == cfg.active_label)
                         & (F.col("valid_to") <= F.date_add(on, cfg.expiry_horizon_days)))
            .select("pk", "vendor_id", "material", "plant_code", "valid_to",
                    F.datediff("valid_to", on).cast("int").alias("days_left")))


def maverick_spend(po_header: DataFrame, po_item: DataFrame,
                   cfg: PurchasingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Order lines bought without their agreement although one was valid that day.

    A line is maverick when an undeleted agreement item of the same system,
    material and plant was valid on the line's document date. Agreements
    are counted per line with ``count_covering_intervals``, which never
    pairs every line of a hot material with every agreement.
    """
    items = current_items(po_item).filter(F.col("deleted").isNull())
    order_hdr = order_headers(po_header, cfg.non_order_types, ["source", "doc_id", "doc_date", "currency"])
    lines = (items.filter(F.col("parent_doc").isNull())
             .select("source", "doc_id", "item_id", "material", "plant_code", "net_value")
             .join(order_hdr, DOC_KEY, "inner"))
    agr_hdr = headers_of_types(po_header, cfg.agreement_types, ["source", "doc_id", "valid_from", "valid_to"])
    agreements = items.select("source", "doc_id", "material", "plant_code").join(agr_hdr, DOC_KEY, "inner")
    counted = count_covering_intervals(lines, agreements, ["source", "material", "plant_code"],
                                       "doc_date", "valid_from", "valid_to", name="agreements")
    return counted.select("source", "doc_id", "item_id", "material", "plant_code", "doc_date",
                          "net_value", "currency", "agreements")


def contract_utilisation(po_header: DataFrame, po_item: DataFrame, cfg: PurchasingConfig = DEFAULT_CONFIG) -> DataFrame:
    """How much of each contract item's quantity purchase orders have called off, also where none has.

    Quantities count if their unit is the contract item's. Call-offs are added up
    per unit before they meet the contract item, so a contract with very many of
    them sends few rows.
    """
    quantities = current_items(po_item).select(*ITEM_KEY, "order_quantity", "order_unit", "deleted", "parent_doc", "parent_item")
    contracts = quantities.join(headers_of_types(po_header, [cfg.contract_type], ["source", "doc_id"]), DOC_KEY, "left_semi")
    orders = order_headers(po_header, cfg.non_order_types, ["source", "doc_id", "doc_type", "doc_date"])
    called = quantities.where("deleted is null and parent_doc is not null and parent_item is not null").join(orders, DOC_KEY) \
        .groupBy("source", F.col("parent_doc").alias("doc_id"), F.col("parent_item").alias("item_id"), F.col("order_unit").alias("unit")) \
        .agg(F.count("*").alias("n"), F.sum("order_quantity").alias("quantity"), F.min("doc_date").alias("first"), F.max("doc_date").alias("last"))
    same_unit = F.col("unit").eqNullSafe(F.col("order_unit"))
    per_item = contracts.join(called, ITEM_KEY, "left").groupBy(*ITEM_KEY, F.col("order_quantity").alias("target_quantity")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("call_offs"),
        F.coalesce(F.sum(F.when(~same_unit, F.col("n"))), F.lit(0)).alias("other_unit_call_offs"),
        F.min("first").alias("first_call_off"), F.max("last").alias("last_call_off"),
        F.coalesce(F.sum(F.when(same_unit, F.col("quantity"))), F.lit(0)).cast("decimal(23,3)").alias("called_quantity"))
    share = F.try_divide(F.col("called_quantity").cast("double"), F.col("target_quantity").cast("double"))
    return per_item.select(
        join_skip_nulls("|", *ITEM_KEY).alias("pk"), "call_offs", "other_unit_call_offs", "first_call_off", "last_call_off",
        "called_quantity", "target_quantity", share.alias("utilisation"))


# --- jobs over a folder of input tables ----------------------------------------------

def contract_items_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return contract_items(t.po_header, t.po_item)


def write_contract_items(spark: SparkSession, base: str, out: str) -> None:
    """Replace the contract items table once its key is unique and non-null."""
    write_snapshot(contract_items_job(spark, base), out,
                   checks=[lambda df: expect_primary_key(df, ["pk"])])


def contract_completeness_checks_job(spark: SparkSession, base: str) -> DataFrame:
    return contract_completeness_checks(contract_items_job(spark, base))


def contract_date_accuracy_checks_job(spark: SparkSession, base: str) -> DataFrame:
    return contract_date_accuracy_checks(contract_items_job(spark, base))


def contract_tax_and_group_checks_job(spark: SparkSession, base: str) -> DataFrame:
    return contract_tax_and_group_checks(contract_items_job(spark, base))


def contract_parent_consistency_checks_job(spark: SparkSession, base: str) -> DataFrame:
    return contract_parent_consistency_checks(contract_items_job(spark, base))


def contract_open_item_uniqueness_job(spark: SparkSession, base: str) -> DataFrame:
    return contract_open_item_uniqueness(contract_items_job(spark, base))


def contract_material_group_consistency_job(spark: SparkSession, base: str) -> DataFrame:
    return contract_material_group_consistency(contract_items_job(spark, base))


def contract_vendor_checks_job(spark: SparkSession, base: str) -> DataFrame:
    return contract_vendor_checks(contract_items_job(spark, base), Tables(spark, base).vendor)


def contract_production_plant_check_job(spark: SparkSession, base: str) -> DataFrame:
    return contract_production_plant_check(contract_items_job(spark, base), Tables(spark, base).plant)


def contract_items_assertions_job(spark: SparkSession, base: str) -> DataFrame:
    return contract_items_assertions(contract_items_job(spark, base), Tables(spark, base).plant)


def write_contract_items_checked(spark: SparkSession, base: str, out: str) -> None:
    """Write contract items joined to plants, failing the build (and keeping the
    previous output) when a key repeats or a required plant attribute is null."""
    t = Tables(spark, base)
    items = contract_items(t.po_header, t.po_item).join(t.plant.drop("source"), "plant_code", "inner")

    def check(df: DataFrame) -> DataFrame:
        return assertion_report(
            expect_primary_key(df, ["pk"]),
            expect_non_null(df, ["plant_name", "bg_name", "division_name", "subdivision_name"]))
    write_snapshot(items, out, checks=[check])


def expiring_contracts_job(spark: SparkSession, base: str) -> DataFrame:
    return expiring_contracts(contract_items_job(spark, base))


def maverick_spend_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return maverick_spend(t.po_header, t.po_item)


def contract_utilisation_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return contract_utilisation(t.po_header, t.po_item)
