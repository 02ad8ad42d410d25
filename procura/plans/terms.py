"""Purchasing terms held in supplier master data, and side by side with the ERP terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.config import DEFAULT_CONFIG, PurchasingConfig
from procura.functions import join_skip_nulls, key_part
from procura.plans.common import records_of, unique_rows
from procura.plans.vendors import vendor_org_terms
from procura.sources import Tables

ORG_SPEC_COLUMNS = ["purchasing_block", "payment_terms", "currency", "incoterms", "incoterm_location"]
ENTITY_SPEC_COLUMNS = ["payment_method", "reconciliation_account"]
MASTER_TERMS_COLUMNS = ["supplier_country_key", "master_id", "purch_org", *ORG_SPEC_COLUMNS, "legal_entity",
                        *ENTITY_SPEC_COLUMNS]


def master_org_terms(org_spec: DataFrame, entity_spec: DataFrame, purch_org: DataFrame,
                     valid_status: str = "Valid") -> DataFrame:
    """Master-data terms per supplier-country key, organisation and legal entity.

    Organisation specifications are kept for organisations with the valid
    status (a semi-join, so a repeated organisation code never duplicates
    rows) and left-joined to the entity specifications of the same key.
    The master-data id is the text before the key's first '|'.
    """
    valid = purch_org.filter(F.col("status") == valid_status).select(F.col("code").alias("purch_org"))
    orgs = org_spec.join(valid, "purch_org", "left_semi")
    joined = orgs.join(entity_spec, "supplier_country_key", "left")
    return joined.withColumn("master_id", key_part("supplier_country_key", "|", 1)).select(*MASTER_TERMS_COLUMNS)


def erp_company_terms(vendor_terms: DataFrame, vendor_company: DataFrame) -> DataFrame:
    """ERP organisation terms per vendor with every company code of the vendor
    (each company × organisation pair of a vendor)."""
    companies = unique_rows(vendor_company, ["vendor_id", "legal_entity", "payment_methods", "reconciliation_account"])
    return vendor_terms.join(companies, "vendor_id", "inner")


def supplier_finance_view(erp_terms: DataFrame, master_terms: DataFrame, legal_entity: DataFrame) -> DataFrame:
    """ERP and master-data terms side by side per vendor, organisation and legal entity.

    ERP rows are left-joined to master-data rows of the same master-data id,
    organisation and legal entity, then kept for valid legal entities (a
    semi-join). The two sets of terms are shown, not compared.
    """
    erp = erp_terms.select(
        "vendor_id", "master_id", "purch_org", "legal_entity", "name_1", "country", "account_group",
        *[F.col(c).alias(f"erp_{c}") for c in ("payment_terms", "currency", "incoterms_1", "incoterms_2",
                                               "deleted", "org_block", "self_billing", "payment_methods",
                                               "reconciliation_account")])
    md = master_terms.select(
        F.col("master_id").alias("__md_master"), F.col("purch_org").alias("__md_org"),
        F.col("legal_entity").alias("__md_entity"), "supplier_country_key",
        *[F.col(c).alias(f"md_{c}") for c in (*ORG_SPEC_COLUMNS, *ENTITY_SPEC_COLUMNS)])
    cond = ((erp["master_id"] == md["__md_master"]) & (erp["purch_org"] == md["__md_org"])
            & (erp["legal_entity"] == md["__md_entity"]))
    joined = erp.join(md, cond, "left").drop("__md_master", "__md_org", "__md_entity").distinct()
    valid = legal_entity.filter(F.coalesce(F.col("is_valid"), F.lit(False))).select(
        F.col("code").alias("legal_entity"))
    kept = joined.join(valid, "legal_entity", "left_semi")
    pk = join_skip_nulls("|", "vendor_id", "supplier_country_key", "purch_org", "legal_entity")
    return kept.select(pk.alias("pk"), *[c for c in joined.columns])


# What the ERP calls each term that master data holds too.
ORG_TERMS = {"purchasing_block": "org_block", "payment_terms": "payment_terms", "currency": "currency",
             "incoterms": "incoterms_1", "incoterm_location": "incoterms_2"}
ENTITY_TERMS = {"payment_method": "payment_methods", "reconciliation_account": "reconciliation_account"}


def _differences(erp: DataFrame, master: DataFrame, level: str, terms: dict[str, str]) -> DataFrame:
    """One row per term of ``erp`` that differs in ``master``, or one that says that master data has no such supplier."""
    held = master.select(key_part("supplier_country_key", "|", 1).alias("master_id"), "unit", "supplier_country_key",
                         *[F.col(m).alias(f"master_{m}") for m in terms])

    def row(term: str, erp_value: Column, master_value: Column) -> Column:
        return F.struct(F.lit(term).alias("term"), erp_value.alias("erp_value"), master_value.alias("master_value"))

    def text(value: Column) -> Column:
        return F.trim(F.coalesce(value, F.lit("")))

    pairs = [(m, F.col(f"erp_{m}"), F.col(f"master_{m}")) for m in terms]
    differing = F.filter(F.array(*[F.when(text(a) != text(b), row(m, a, b)) for m, a, b in pairs]), lambda x: x.isNotNull())
    nothing = F.lit(None).cast("string")
    found = F.when(F.col("supplier_country_key").isNull(), F.array(row("missing", nothing, nothing))).otherwise(differing)
    compared = erp.select("vendor_id", "master_id", "unit", *[F.col(e).alias(f"erp_{m}") for m, e in terms.items()]).distinct() \
        .join(held.distinct(), ["master_id", "unit"], "left")
    return compared.select("vendor_id", F.lit(level).alias("level"), "unit", "supplier_country_key", F.inline(found))


def supplier_terms_mismatches(vendor: DataFrame, vendor_org: DataFrame, vendor_company: DataFrame, org_spec: DataFrame,
                              entity_spec: DataFrame, purch_org: DataFrame, legal_entity: DataFrame,
                              cfg: PurchasingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Terms of valid organisations and legal entities that differ between the ERP and supplier master data.

    Surrounding blanks don't count, and a null equals an empty text. An ERP row
    whose supplier has no terms there in master data is listed as missing.
    """
    vendors = vendor.where(F.col("source") == cfg.primary_source).select("vendor_id", "master_id").distinct()
    orgs = vendor_org.where(F.col("source") == cfg.primary_source).withColumn("unit", F.col("purch_org")) \
        .join(purch_org.where("status = 'Valid'").select(F.col("code").alias("unit")), "unit", "left_semi")
    entities = vendor_company.where(F.col("source") == cfg.primary_source).withColumn("unit", F.col("legal_entity")) \
        .join(legal_entity.where("is_valid").select(F.col("code").alias("unit")), "unit", "left_semi")
    return _differences(orgs.join(vendors, "vendor_id"), org_spec.withColumn("unit", F.col("purch_org")), "organisation", ORG_TERMS).union(
        _differences(entities.join(vendors, "vendor_id"), entity_spec.withColumn("unit", F.col("legal_entity")), "entity", ENTITY_TERMS))


# --- jobs over a folder of input tables ----------------------------------------------

def master_org_terms_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return master_org_terms(
        records_of(t["supplier_record"], "org_spec", "supplier_country_key", "purch_org", *ORG_SPEC_COLUMNS),
        records_of(t["supplier_record"], "entity_spec", "supplier_country_key", "legal_entity", *ENTITY_SPEC_COLUMNS),
        records_of(t["code_list"], "purch_org", "code", "status"))


def supplier_finance_view_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    companies = records_of(t["supplier_record"].where(F.col("source") == DEFAULT_CONFIG.primary_source), "vendor_company",
                           "vendor_id", "legal_entity", "payment_methods", "reconciliation_account")
    erp = erp_company_terms(vendor_org_terms(t.vendor, t.vendor_org), companies)
    return supplier_finance_view(erp, master_org_terms_job(spark, base), records_of(t["code_list"], "legal_entity", "code", "is_valid"))


def supplier_terms_mismatches_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    records, codes = t["supplier_record"], t["code_list"]
    return supplier_terms_mismatches(
        t.vendor, t.vendor_org, *[records.where(F.col("record") == kind) for kind in ("vendor_company", "org_spec", "entity_spec")],
        *[codes.where(F.col("record") == kind) for kind in ("purch_org", "legal_entity")])
