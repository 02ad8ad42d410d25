with versions as (
  select distinct * from po_item
),
compared as (
  select *, row_number() over w = 1 as is_first,
    list_filter([
      case when account_category is distinct from lag(account_category) over w then 'account_category' end,
      case when base_unit is distinct from lag(base_unit) over w then 'base_unit' end,
      case when changed_on is distinct from lag(changed_on) over w then 'changed_on' end,
      case when company_code is distinct from lag(company_code) over w then 'company_code' end,
      case when deleted is distinct from lag(deleted) over w then 'deleted' end,
      case when item_category is distinct from lag(item_category) over w then 'item_category' end,
      case when material is distinct from lag(material) over w then 'material' end,
      case when material_group is distinct from lag(material_group) over w then 'material_group' end,
      case when net_price is distinct from lag(net_price) over w then 'net_price' end,
      case when net_value is distinct from lag(net_value) over w then 'net_value' end,
      case when order_quantity is distinct from lag(order_quantity) over w then 'order_quantity' end,
      case when order_unit is distinct from lag(order_unit) over w then 'order_unit' end,
      case when parent_doc is distinct from lag(parent_doc) over w then 'parent_doc' end,
      case when parent_item is distinct from lag(parent_item) over w then 'parent_item' end,
      case when plant_code is distinct from lag(plant_code) over w then 'plant_code' end,
      case when price_unit is distinct from lag(price_unit) over w then 'price_unit' end,
      case when self_billing is distinct from lag(self_billing) over w then 'self_billing' end,
      case when shipping is distinct from lag(shipping) over w then 'shipping' end,
      case when short_text is distinct from lag(short_text) over w then 'short_text' end,
      case when tax_code is distinct from lag(tax_code) over w then 'tax_code' end
    ], lambda x: x is not null) as changed
  from versions
  window w as (partition by source, doc_id, item_id order by extracted_at)
),
periods as (
  select *, row_number() over p as version, lead(extracted_at) over p as valid_to
  from compared
  where is_first or len(changed) > 0
  window p as (partition by source, doc_id, item_id order by extracted_at)
)
select source, doc_id, item_id, version::integer as version, extracted_at as valid_from, valid_to,
  valid_to is null as is_current, case when is_first then [] else changed end as changed_columns,
  material, material_group, short_text, plant_code, company_code, order_quantity, order_unit, base_unit, price_unit, net_price, net_value, deleted, changed_on, item_category, account_category, shipping, parent_doc, parent_item, self_billing, tax_code
from periods
