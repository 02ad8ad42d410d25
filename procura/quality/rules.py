"""Row-level controls per dataset, looked up by registry name.

Each rule reads columns prepared by its dataset's scoring job (for
example parent values, group statistics, vendor flags). The last word of
a name is its DQ dimension.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from procura.config import DEFAULT_CONFIG, PurchasingConfig
from procura.functions import filled, one_time_vendor
from procura.plans.contracts import intercompany_match, one_material_group
from procura.quality.scoring import Rule


def _rules(*rules: Rule) -> dict[str, Rule]:
    return {r.name: r for r in rules}


def _same_as_parent(c: str) -> F.Column:
    return F.col(c).eqNullSafe(F.col(f"parent_{c}"))


def contract_rules(cfg: PurchasingConfig = DEFAULT_CONFIG) -> dict[str, Rule]:
    """Controls of contract and scheduling-agreement items."""
    floor, ceiling = F.lit(cfg.date_floor), F.lit(cfg.date_ceiling)
    is_contract = F.col("doc_type") == cfg.contract_type
    deleted = F.col("deleted").isNotNull()
    return _rules(
        Rule("contract_material_group_completeness", filled("material_group")),
        Rule("contract_incoterms_completeness", F.col("incoterms") != ""),
        Rule("contract_payment_terms_completeness", filled("payment_terms")),
        Rule("contract_valid_to_completeness", F.col("valid_to").isNotNull()),
        Rule("contract_valid_from_completeness", F.col("valid_from").isNotNull()),
        Rule("contract_valid_from_accuracy", (F.col("valid_from") > floor) & (F.col("valid_from") < ceiling)),
        Rule("contract_valid_to_accuracy", F.col("valid_to") < ceiling),
        Rule("contract_self_billing_tax_consistency",
             ~F.col("self_billing").eqNullSafe(F.lit("X")) | filled("tax_code")),
        Rule("contract_material_group_accuracy", ~F.col("material_group").eqNullSafe(F.lit("150101"))),
        Rule("contract_parent_tax_consistency", _same_as_parent("tax_code"), is_contract),
        Rule("contract_parent_incoterms_consistency", _same_as_parent("incoterms"), is_contract),
        Rule("contract_parent_payment_terms_consistency", _same_as_parent("payment_terms"), is_contract),
        Rule("contract_open_item_uniqueness", F.col("__open_items") <= 1),
        Rule("contract_material_group_consistency", one_material_group()),
        Rule("contract_vendor_block_consistency",
             F.col("__has_vendor").isNull() | ~F.col("__vendor_blocked") | deleted),
        Rule("contract_obsolete_material_consistency",
             ~F.col("is_obsolete_material").eqNullSafe(F.lit(True)) | deleted),
        Rule("contract_parent_deletion_consistency",
             F.col("deleted").isNull() == F.col("parent_deleted").isNull(), is_contract),
        Rule("contract_parent_shipping_consistency", _same_as_parent("shipping"), is_contract),
        Rule("contract_parent_self_billing_consistency", _same_as_parent("self_billing"), is_contract),
        Rule("contract_intercompany_consistency", intercompany_match(cfg), deleted),
        Rule("contract_production_plant_consistency",
             F.col("bau_activity").isin(*cfg.production_activities), deleted),
    )


def price_rules(cfg: PurchasingConfig = DEFAULT_CONFIG) -> dict[str, Rule]:
    """Controls of material price rows."""
    floor, ceiling = F.lit(cfg.date_floor), F.lit(cfg.date_ceiling)
    return _rules(
        Rule("price_unit_completeness", filled("unit")),
        Rule("price_base_unit_completeness", filled("base_unit")),
        Rule("price_valid_from_accuracy", (F.col("valid_from") > floor) & (F.col("valid_from") < ceiling)),
    )


def supplier_rules(cfg: PurchasingConfig = DEFAULT_CONFIG) -> dict[str, Rule]:
    """Controls of supplier lineage rows (one per vendor). '' passes completeness."""
    exempt = F.col("vendor_blocked").isNotNull() | one_time_vendor("vendor_name_1")

    def present(c: str, allow_exempt: bool = False) -> F.Column:
        return F.col(c).isNotNull() | exempt if allow_exempt else F.col(c).isNotNull()

    segment_known = F.col("taxonomy_segment_code").isNotNull()
    valid_segment = F.col("taxonomy_segment_status").eqNullSafe(F.lit("Valid"))
    valid_parent = F.col("ultimate_status").eqNullSafe(F.lit("Valid"))
    return _rules(
        Rule("supplier_country_completeness", present("vendor_country")),
        Rule("supplier_name_completeness", present("vendor_name_1")),
        Rule("supplier_city_completeness", present("vendor_city", True)),
        Rule("supplier_postal_code_completeness", present("vendor_postal_code", True)),
        Rule("supplier_street_completeness", present("vendor_street", True)),
        Rule("supplier_street_consistency", F.col("vendor_street") == F.col("supplier_address_1")),
        Rule("supplier_segment_consistency", segment_known & (valid_segment | ~valid_parent)),
        Rule("supplier_vat_completeness", present("vendor_vat_no", True)),
    )


def taxonomy_rules(cfg: PurchasingConfig = DEFAULT_CONFIG) -> dict[str, Rule]:
    """Controls of taxonomy segments. '' passes completeness."""
    def present(c: str) -> F.Column:
        return F.col(c).isNotNull()

    return _rules(
        Rule("taxonomy_segment_name_completeness", present("segment_name")),
        Rule("taxonomy_subcommodity_ref_completeness", present("subcommodity_ref")),
        Rule("taxonomy_portfolio_ref_completeness", present("portfolio_ref")),
        Rule("taxonomy_raw_material_completeness", present("is_raw_material")),
        Rule("taxonomy_valid_from_completeness", present("valid_from")),
        Rule("taxonomy_valid_to_completeness", present("valid_to")),
        Rule("taxonomy_segment_status_completeness", present("segment_status")),
        Rule("taxonomy_subcommodity_code_completeness", present("subcommodity_code")),
        Rule("taxonomy_subcommodity_name_completeness", present("subcommodity_name")),
        Rule("taxonomy_commodity_ref_completeness", present("commodity_ref")),
        Rule("taxonomy_subcommodity_status_completeness", present("subcommodity_status")),
        Rule("taxonomy_commodity_code_completeness", present("commodity_code")),
        Rule("taxonomy_commodity_name_completeness", present("commodity_name")),
        Rule("taxonomy_portfolio_code_completeness", present("portfolio_code")),
        Rule("taxonomy_portfolio_name_completeness", present("portfolio_name")),
        Rule("taxonomy_system_code_conformity", F.length("system_segment_code") == 6),
    )


RULE_SETS = {
    "contract_agreement": contract_rules,
    "material_price": price_rules,
    "supplier_lineage": supplier_rules,
    "taxonomy_hierarchy": taxonomy_rules,
}
