"""Declared schemas of the raw extracts.

Ids are text (often zero-padded), money is decimal(18,2), quantities
decimal(13,3), rates decimal(12,6) and timestamps are UTC instants.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DataType, DateType, DecimalType, IntegerType, StringType,
    StructField, StructType, TimestampType,
)

S = StringType()
D = DateType()
TS = TimestampType()
INT = IntegerType()
BOOL = BooleanType()
MONEY = DecimalType(18, 2)
QTY = DecimalType(13, 3)
RATE = DecimalType(12, 6)


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PO_HEADER = _struct(
    ("source", S), ("doc_id", S), ("doc_type", S), ("doc_category", S), ("vendor_id", S),
    ("purch_org", S), ("purch_group", S), ("payment_terms", S), ("incoterms_1", S),
    ("incoterms_2", S), ("currency", S), ("doc_date", D), ("created_on", D),
    ("valid_from", D), ("valid_to", D), ("your_reference", S), ("extracted_at", TS),
)

PO_ITEM = _struct(
    ("source", S), ("doc_id", S), ("item_id", S), ("material", S), ("material_group", S),
    ("short_text", S), ("plant_code", S), ("company_code", S), ("order_quantity", QTY),
    ("order_unit", S), ("base_unit", S), ("price_unit", INT), ("net_price", MONEY),
    ("net_value", MONEY), ("deleted", S), ("changed_on", D), ("item_category", S),
    ("account_category", S), ("shipping", S), ("parent_doc", S), ("parent_item", S),
    ("self_billing", S), ("tax_code", S), ("extracted_at", TS),
)

ACCOUNT_ASSIGNMENT = _struct(
    ("source", S), ("doc_id", S), ("item_id", S), ("serial_no", S), ("gl_account", S),
    ("cost_center", S), ("order_id", S), ("wbs_id", S), ("quantity", QTY),
)

VENDOR = _struct(
    ("source", S), ("vendor_id", S), ("country", S), ("name_1", S), ("name_2", S),
    ("street", S), ("city", S), ("postal_code", S), ("region", S), ("vat_no", S),
    ("account_group", S), ("confirmed_on", D), ("created_on", D), ("alt_payee", S),
    ("plant_code", S), ("master_id", S), ("posting_block", S), ("purchasing_block", S),
    ("block_function", S),
)

VENDOR_ORG = _struct(
    ("source", S), ("vendor_id", S), ("purch_org", S), ("created_on", D),
    ("payment_terms", S), ("currency", S), ("incoterms_1", S), ("incoterms_2", S),
    ("deleted", S), ("org_block", S), ("self_billing", S), ("self_billing_returns", S),
)

CONDITION_HEADER = _struct(
    ("source", S), ("condition_id", S), ("client", S), ("variable_key", S), ("usage", S),
    ("table_no", S), ("created_on", D),
)

CONDITION_ITEM = _struct(
    ("source", S), ("condition_id", S), ("sequence", S), ("condition_type", S),
    ("application", S), ("rate", MONEY), ("currency", S), ("pricing_unit", INT),
    ("unit", S), ("base_unit", S), ("condition_deleted", S),
)

CONTRACT_VALIDITY = _struct(
    ("source", S), ("condition_id", S), ("client", S), ("application", S), ("doc_id", S),
    ("item_id", S), ("valid_from", D), ("valid_to", D),
)

INFO_VALIDITY = _struct(
    ("source", S), ("condition_id", S), ("vendor_id", S), ("plant_code", S),
    ("material", S), ("info_category", S), ("valid_from", D), ("valid_to", D),
)

EXCHANGE_RATE = _struct(
    ("source", S), ("type", S), ("from_currency", S), ("to_currency", S), ("date", D),
    ("exchange_rate", RATE),
)

PLANT = _struct(
    ("plant_code", S), ("source", S), ("plant_name", S), ("bg_name", S),
    ("division_name", S), ("subdivision_name", S), ("bau_short_name", S),
    ("bau_activity", S), ("is_valid", BOOL), ("country", S),
)

CONTROL_REGISTRY = _struct(
    ("control_name", S), ("dataset", S), ("implementation_status", S), ("data_domain", S),
    ("issue", S), ("bg_clm", BOOL), ("bg_lgt", BOOL), ("bg_sea", BOOL), ("bg_ele", BOOL),
    ("bg_int", BOOL), ("bg_pwt", BOOL),
)

SCHEMAS: dict[str, StructType] = {
    "po_header": PO_HEADER,
    "po_item": PO_ITEM,
    "account_assignment": ACCOUNT_ASSIGNMENT,
    "vendor": VENDOR,
    "vendor_org": VENDOR_ORG,
    "condition_header": CONDITION_HEADER,
    "condition_item": CONDITION_ITEM,
    "contract_validity": CONTRACT_VALIDITY,
    "info_validity": INFO_VALIDITY,
    "exchange_rate": EXCHANGE_RATE,
    "plant": PLANT,
    "control_registry": CONTROL_REGISTRY,
}

PO_ITEM_COLUMNS = [f.name for f in PO_ITEM.fields]
