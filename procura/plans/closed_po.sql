-- Closed purchase-order lines with EUR value, main account assignment, vendor and plant.
WITH cur AS (SELECT * FROM po_item QUALIFY row_number() OVER (PARTITION BY source, doc_id, item_id ORDER BY extracted_at DESC) = 1),
h AS (SELECT DISTINCT source, doc_id, doc_type, doc_date, vendor_id, currency FROM po_header),
aa AS (SELECT * FROM (SELECT DISTINCT * FROM account_assignment)
       QUALIFY row_number() OVER (PARTITION BY source, doc_id, item_id ORDER BY quantity DESC NULLS LAST, serial_no ASC) = 1),
v AS (SELECT DISTINCT source, vendor_id, name_1, country FROM vendor),
p AS (SELECT plant_code, plant_name, bg_name FROM plant WHERE is_valid),
r AS (SELECT DISTINCT source, from_currency, date, exchange_rate FROM exchange_rate
      WHERE type = 'M' AND to_currency = 'EUR' AND date > DATE '2020-01-01'),
cpo AS (
    SELECT concat_ws('|', c.source, c.plant_code, c.doc_id, c.item_id) AS pk, c.source, c.doc_id, c.item_id,
           h.doc_type, h.doc_date, h.vendor_id, v.name_1 AS vendor_name, v.country AS vendor_country, c.material,
           replace(c.material_group, '-', '') AS purchase_category, c.plant_code, p.plant_name, p.bg_name,
           c.order_quantity, c.net_value, h.currency, r.exchange_rate,
           CASE WHEN h.currency = 'EUR' THEN c.net_value
                ELSE CAST(round(r.exchange_rate * c.net_value, 2) AS DECIMAL(18, 2)) END AS value_eur,
           aa.gl_account, aa.cost_center
    FROM cur c
    LEFT JOIN h ON h.source = c.source AND h.doc_id = c.doc_id
    LEFT JOIN aa ON aa.source = c.source AND aa.doc_id = c.doc_id AND aa.item_id = c.item_id
    LEFT JOIN v ON v.source = c.source AND v.vendor_id = h.vendor_id
    LEFT JOIN p ON p.plant_code = c.plant_code
    LEFT JOIN r ON r.source = c.source AND r.date = h.doc_date AND r.from_currency = h.currency
    WHERE h.doc_type IS NOT NULL AND h.doc_type NOT IN ('ZRA', 'LPA', 'ZMK'))
SELECT * FROM cpo
