"""Part spend, substance composition and master-data terms on small rows built here."""

from decimal import Decimal

from procura.plans.parts import part_lifetime_spend, part_substances
from procura.plans.terms import master_org_terms, supplier_finance_view
from procura.sources.schemas import PLANT


# Parts, programmes, substances and supplier terms below are made up for the test.


def test_part_spend_sums_across_programmes(spark):
    program_part = spark.createDataFrame(
        [("PG1", "p1", "000777", "Plant H158", Decimal("1.00"), None, None),
         ("PG2", "p9", "000777", "Plant X", Decimal("2.00"), None, None),
         ("PG1", "p2", "000888", "Plant INED", Decimal("5.00"), None, None)],
        "program_id string, part_id string, part_number string, part_plant string, unit_price decimal(18,2), "
        "net_weight decimal(13,3), gross_weight decimal(13,3)")
    program = spark.createDataFrame([("PG1", 2, Decimal("1.000000")), ("PG2", 3, Decimal("0.500000"))],
                                    "program_id string, lifetime_years int, exchange_rate decimal(12,6)")
    variant_usage = spark.createDataFrame([("PG1", "v1", "p1", 2), ("PG1", "v2", "p1", 1), ("PG2", "v3", "p9", 5)],
                                          "program_id string, variant_id string, part_id string, "
                                          "number_parts_per_variant int")
    variant = spark.createDataFrame([("PG1", "v1", 40), ("PG1", "v2", 20), ("PG2", "v3", 10)],
                                    "program_id string, variant_id string, yearly_volume_cars_average int")
    plant = spark.createDataFrame([("H158", "EP1", "Plant H158", "CLM", "Thermal", "South", "H", None, True, "IT"),
                                   ("H158", "EP2", "PLANT H158", "CLM", "Thermal", "South", "H", None, True, "IT")],
                                  PLANT)
    got = {r.pk: r for r in part_lifetime_spend(program_part, program, variant_usage, variant, plant).collect()}
    part = got["000777"]
    # yearly 100 and 50, years 2 and 3, price 1 and 2
    assert (part.yearly_volume, part.lifetime_volume, part.lifetime_spend) == (150, 350, Decimal("500.00"))
    assert (part.lifetime_years, part.unit_price, part.program_id, part.plant_code) == (5, Decimal("3.00"), "PG1", "H158")
    assert part.plant_name == "Plant H158"
    assert got["000888"].plant_code == "" and got["000888"].yearly_volume is None
    assert len(got) == 2


def test_substance_share_and_weight(spark):
    composition = spark.createDataFrame(
        [("M1-N1", Decimal("50.000"), "p", "n", "S1", Decimal("0.100000")),
         ("M1-N1", Decimal("50.000"), "p", "n", "S1", Decimal("0.200000")),
         ("M1-N1", Decimal("50.000"), "p", "n", "S9", Decimal("0.500000"))],
        "id string, measured_weight decimal(13,3), path string, last_node string, substance_node_id string, "
        "substance_percentage decimal(12,6)")
    part_link = spark.createDataFrame([("PN1", "N1", "M1", "CLM", "REF1"), ("PN1", "N1", "M1", "CLM", "REF1")],
                                      "part_or_item_number string, node_id string, module_id string, bg string, "
                                      "purchase_reference_key string")
    substance = spark.createDataFrame([("S1", " Lead__(II) oxide ")], "node_id string, synonym string")
    part_text = spark.createDataFrame([("M1", "N1", "PN1", None, "Bracket"), ("M1", "N1", "PN1", None, "Bracket")],
                                      "module_id string, node_id string, part_or_item_number string, "
                                      "article_name string, description string")
    got = {r.substance: r for r in part_substances(composition, part_link, substance, part_text).collect()}
    lead = got["part_substance_lead_ii_oxide"]
    assert (lead.substance_share, lead.substance_weight, lead.part_text) == (
        Decimal("0.300000"), Decimal("15.000000000"), "Bracket")
    assert "part_substance" in got                      # an unknown substance keeps the bare prefix


def test_master_terms_and_finance_view(spark):
    org_spec = spark.createDataFrame(
        [("SM1|DE", "DE10", None, None, "Z030", "EUR", "DAP", "Berlin", None, None, None, None, None),
         ("SM1|DE", "XX99", None, None, "Z060", "EUR", "DAP", "Berlin", None, None, None, None, None)],
        "supplier_country_key string, purch_org string, purchasing_block string, old_payment_terms string, "
        "payment_terms string, currency string, incoterms string, incoterm_location string, confirmation string, "
        "order_agent string, goods_agent string, forwarding_agent string, invoice_agent string")
    entity_spec = spark.createDataFrame(
        [("SM1|DE", "1000", "T", "160000", None, None, None, None, None, None, None, None)],
        "supplier_country_key string, legal_entity string, payment_method string, reconciliation_account string, "
        "sort_key string, withholding_code string, previous_account string, check_double_invoice string, "
        "clerk_address string, clerk string, memo string, house_bank string")
    purch_org = spark.createDataFrame([("Valid", "DE10"), ("Valid", "DE10"), ("Blocked", "XX99")],
                                      "status string, code string")
    terms = master_org_terms(org_spec, entity_spec, purch_org)
    rows = terms.collect()
    assert [(r.master_id, r.purch_org, r.legal_entity, r.payment_terms) for r in rows] == [("SM1", "DE10", "1000", "Z030")]
    erp = spark.createDataFrame(
        [("V1", "SM1", "DE10", "1000", "Acme", "DE", "Z001", "Z014", "EUR", "DAP", "Berlin", None, None, None, "T",
          "160000", None),
         ("V1", "SM1", "DE10", "2000", "Acme", "DE", "Z001", "Z014", "EUR", "DAP", "Berlin", None, None, None, "T",
          "160000", None)],
        "vendor_id string, master_id string, purch_org string, legal_entity string, name_1 string, country string, "
        "account_group string, payment_terms string, currency string, incoterms_1 string, incoterms_2 string, "
        "deleted string, org_block string, self_billing string, payment_methods string, "
        "reconciliation_account string, withholding_code string")
    legal_entity = spark.createDataFrame([(True, "1000"), (False, "2000")], "is_valid boolean, code string")
    view = supplier_finance_view(erp, terms, legal_entity).collect()
    assert [(r.pk, r.erp_payment_terms, r.md_payment_terms) for r in view] == [("V1|SM1|DE|DE10|1000", "Z014", "Z030")]
