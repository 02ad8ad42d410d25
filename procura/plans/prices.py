"""Purchase prices from price conditions, matched to contract items; price checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.config import DEFAULT_CONFIG, PurchasingConfig
from procura.functions import (
    filled, intercompany_flag, join_skip_nulls, rescale_currency, strip_leading_zeros, unit_price,
    verdict,
)
from procura.plans.common import DOC_KEY, current_items, headers_of_types, one_per_vendor, order_headers, unique_rows
from procura.sources import Tables, write_split

CONTRACT_PRICE_ORIGIN = "A016"
INFO_PRICE_ORIGIN = "A017"
CONSIGNMENT_CATEGORY = "2"
MATERIAL_APPLICATION = "M"

INFO_RECORD_PRICE_COLUMNS = [
    "source", "condition_id", "sequence", "origin", "condition_type", "rate", "rate_scaled",
    "currency", "pricing_unit", "unit", "base_unit", "doc_id", "item_id", "material", "vendor_id",
    "plant_code", "info_category", "valid_from", "valid_to",
]
MATERIAL_PRICE_COLUMNS = ["contract_pk", *INFO_RECORD_PRICE_COLUMNS, "intercompany"]


def price_conditions(condition_item: DataFrame, condition_header: DataFrame) -> DataFrame:
    """Material price lines of contract-item and info-record conditions.

    ``origin`` is the condition usage followed by its table number.
    """
    items = unique_rows(condition_item, ["source", "condition_id", "sequence", "condition_type",
                                         "application", "rate", "currency", "pricing_unit", "unit",
                                         "base_unit"])
    heads = unique_rows(condition_header, ["source", "condition_id", "client", "usage", "table_no"])
    joined = items.join(heads, ["source", "condition_id"], "inner") \
        .withColumn("origin", F.concat("usage", "table_no"))
    return joined.filter(F.col("origin").isin(CONTRACT_PRICE_ORIGIN, INFO_PRICE_ORIGIN)
                         & (F.col("application") == MATERIAL_APPLICATION)).drop("usage", "table_no")


def price_contracts(po_header: DataFrame, po_item: DataFrame, vendor: DataFrame,
                    cfg: PurchasingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Current items of contracts with the header vendor and its intercompany flag."""
    headers = headers_of_types(po_header, [cfg.contract_type], ["source", "doc_id", "vendor_id"])
    items = current_items(po_item.join(headers.select(*DOC_KEY), DOC_KEY, "left_semi")) \
        .select("source", "doc_id", "item_id", "material", "plant_code", "item_category")
    vendors = one_per_vendor(vendor, ["source", "vendor_id", "account_group"]) \
        .withColumn("__has_vendor", F.lit(True))
    contracts = headers.join(items, DOC_KEY, "inner").join(vendors, ["source", "vendor_id"], "left")
    return contracts.withColumn(
        "intercompany", intercompany_flag("account_group", F.col("__has_vendor").isNotNull(),
                                          cfg.intercompany_account_group)
    ).drop("account_group", "__has_vendor")


def matched_prices(condition_item: DataFrame, condition_header: DataFrame,
                   contract_validity: DataFrame, info_validity: DataFrame, po_header: DataFrame,
                   po_item: DataFrame, vendor: DataFrame,
                   cfg: PurchasingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every price condition matched to a contract item, by either path.

    Path one follows the contract-item validity records to the contract
    item; path two matches info-record validity to contract items of the
    same material, plant, vendor and category. Both paths are unioned with
    no precedence between them.
    """
    conditions = price_conditions(condition_item, condition_header)
    contracts = price_contracts(po_header, po_item, vendor, cfg)

    by_item = (conditions
               .join(unique_rows(contract_validity, ["source", "condition_id", "client", "application",
                                                     "doc_id", "item_id", "valid_from", "valid_to"]),
                     ["source", "condition_id", "client", "application"], "inner")
               .join(contracts, ["source", "doc_id", "item_id"], "inner")
               .withColumn("info_category", F.col("item_category")))

    info = unique_rows(info_validity, ["source", "condition_id", "vendor_id", "plant_code", "material",
                                       "info_category", "valid_from", "valid_to"])
    by_info = (conditions.join(info, ["source", "condition_id"], "inner")
               .join(contracts.withColumnRenamed("item_category", "info_category"),
                     ["source", "material", "plant_code", "vendor_id", "info_category"], "inner"))

    columns = ["source", "condition_id", "sequence", "origin", "condition_type", "rate", "currency",
               "pricing_unit", "unit", "base_unit", "doc_id", "item_id", "material", "vendor_id",
               "plant_code", "info_category", "valid_from", "valid_to", "intercompany"]
    prices = by_item.select(*columns).unionByName(by_info.select(*columns))
    return prices.select(
        join_skip_nulls("|", "source", "doc_id", "item_id").alias("contract_pk"),
        "source", "condition_id", "sequence", "origin", "condition_type", "rate",
        rescale_currency("rate", "currency", cfg.currency_decimals).alias("rate_scaled"),
        "currency", "pricing_unit", "unit", "base_unit", "doc_id", "item_id",
        strip_leading_zeros("material").alias("material"),
        strip_leading_zeros("vendor_id").alias("vendor_id"),
        "plant_code", "info_category", "valid_from", "valid_to", "intercompany")


def is_contract_price() -> F.Column:
    """Contract-item prices, and info-record prices of consignment items."""
    return (F.col("origin") == CONTRACT_PRICE_ORIGIN) | (
        (F.col("origin") == INFO_PRICE_ORIGIN)
        & F.coalesce(F.col("info_category") == CONSIGNMENT_CATEGORY, F.lit(False)))


def material_prices(prices: DataFrame) -> DataFrame:
    """Contract and consignment prices, keyed to the contract items table."""
    return prices.filter(is_contract_price()).select(*MATERIAL_PRICE_COLUMNS).distinct()


def info_record_prices(prices: DataFrame) -> DataFrame:
    """The remaining info-record prices (each matched price goes to exactly one table)."""
    return prices.filter(~is_contract_price()).select(*INFO_RECORD_PRICE_COLUMNS).distinct()


def price_unit_checks(condition_item: DataFrame) -> DataFrame:
    """Unit of measure and base unit are filled on each price line."""
    rows = unique_rows(condition_item, ["source", "condition_id", "sequence", "unit", "base_unit"])
    return rows.select("source", "condition_id", "sequence", "unit", "base_unit",
                       verdict(filled("unit")).alias("unit_ok"),
                       verdict(filled("base_unit")).alias("base_unit_ok"))


def price_valid_from_accuracy(contract_validity: DataFrame, info_validity: DataFrame,
                              cfg: PurchasingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Plausible validity start on contract and info-record validity rows."""
    cols = ["source", "condition_id", "valid_from", "valid_to"]
    rows = (contract_validity.select(F.lit("contract").alias("origin_table"), *cols)
            .unionByName(info_validity.select(F.lit("info").alias("origin_table"), *cols))
            .distinct())
    ok = (F.col("valid_from") > F.lit(cfg.date_floor)) & (F.col("valid_from") < F.lit(cfg.date_ceiling))
    return rows.withColumn("valid_from_ok", verdict(ok))


def price_compliance(po_item: DataFrame, po_header: DataFrame, prices: DataFrame,
                     condition_type: str = "PB00", cfg: PurchasingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Unit price of call-off lines against the contract price valid on the order date."""
    headers = order_headers(po_header, cfg.non_order_types, ["source", "doc_id", "doc_date", "currency"])
    lines = (current_items(po_item)
             .filter(F.col("parent_doc").isNotNull() & F.col("parent_item").isNotNull())
             .join(headers, DOC_KEY, "inner")
             .select("source", "doc_id", "item_id", "doc_date", "currency",
                     join_skip_nulls("|", "source", "parent_doc", "parent_item").alias("__contract"),
                     unit_price().alias("unit_price")))
    contract_prices = material_prices(prices).filter(F.col("condition_type") == condition_type).select(
        F.col("contract_pk").alias("__contract"), "condition_id", F.col("valid_from").alias("__from"),
        F.col("valid_to").alias("__to"), F.col("currency").alias("contract_currency"),
        F.when(F.col("pricing_unit") != 0,
               F.col("rate_scaled").cast("double") / F.col("pricing_unit").cast("double"))
        .alias("contract_unit_price"))
    matched = lines.join(contract_prices, "__contract", "inner").filter(
        (F.col("__from") <= F.col("doc_date")) & (F.col("doc_date") <= F.col("__to")))
    comparable = (F.col("currency") == F.col("contract_currency")) & (F.col("contract_unit_price") != 0)
    deviation = F.when(comparable, F.col("unit_price") / F.col("contract_unit_price") - 1)
    return matched.select("source", "doc_id", "item_id", "doc_date", "condition_id",
                          F.col("__from").alias("valid_from"), "currency", "contract_currency",
                          "unit_price", "contract_unit_price", deviation.alias("deviation"))


# --- jobs over a folder of input tables ----------------------------------------------

def matched_prices_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return matched_prices(t.condition_item, t.condition_header, t.contract_validity, t.info_validity,
                          t.po_header, t.po_item, t.vendor)


def material_prices_job(spark: SparkSession, base: str) -> DataFrame:
    return material_prices(matched_prices_job(spark, base))


def info_record_prices_job(spark: SparkSession, base: str) -> DataFrame:
    return info_record_prices(matched_prices_job(spark, base))


def write_prices(spark: SparkSession, base: str, material_out: str, info_out: str) -> None:
    """Write both price tables from one computation of the matched prices."""
    write_split(matched_prices_job(spark, base),
                {material_out: is_contract_price(), info_out: ~is_contract_price()},
                columns={material_out: MATERIAL_PRICE_COLUMNS, info_out: INFO_RECORD_PRICE_COLUMNS},
                distinct=True)


def price_unit_checks_job(spark: SparkSession, base: str) -> DataFrame:
    return price_unit_checks(Tables(spark, base).condition_item)


def price_valid_from_accuracy_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return price_valid_from_accuracy(t.contract_validity, t.info_validity)


def price_compliance_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return price_compliance(t.po_item, t.po_header, matched_prices_job(spark, base))
