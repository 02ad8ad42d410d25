-- Info-record prices that are not contract or consignment prices.
WITH cur AS (SELECT * FROM po_item QUALIFY row_number() OVER (PARTITION BY source, doc_id, item_id ORDER BY extracted_at DESC) = 1),
cond AS (
    SELECT i.source, i.condition_id, i.sequence, i.condition_type, i.application, i.rate, i.currency,
           i.pricing_unit, i.unit, i.base_unit, h.client, h.usage || h.table_no AS origin
    FROM (SELECT DISTINCT * FROM condition_item) i
    JOIN (SELECT DISTINCT * FROM condition_header) h ON h.source = i.source AND h.condition_id = i.condition_id
    WHERE h.usage || h.table_no IN ('A016', 'A017') AND i.application = 'M'),
k AS (
    SELECT c.source, c.doc_id, c.item_id, c.material, c.plant_code, c.item_category, h.vendor_id,
           CASE WHEN v.vendor_id IS NULL THEN NULL WHEN v.account_group = 'Z007' THEN 'True' ELSE 'False' END AS intercompany
    FROM (SELECT DISTINCT source, doc_id, vendor_id FROM po_header WHERE doc_type = 'ZRA') h
    JOIN cur c ON c.source = h.source AND c.doc_id = h.doc_id
    LEFT JOIN (SELECT DISTINCT source, vendor_id, account_group FROM vendor) v
           ON v.source = h.source AND v.vendor_id = h.vendor_id),
p1 AS (
    SELECT cond.*, k.doc_id, k.item_id, k.material, k.vendor_id, k.plant_code, k.item_category AS info_category,
           cv.valid_from, cv.valid_to, k.intercompany
    FROM cond
    JOIN (SELECT DISTINCT * FROM contract_validity) cv
      ON cv.source = cond.source AND cv.condition_id = cond.condition_id AND cv.client = cond.client
     AND cv.application = cond.application
    JOIN k ON k.source = cv.source AND k.doc_id = cv.doc_id AND k.item_id = cv.item_id),
p2 AS (
    SELECT cond.*, k.doc_id, k.item_id, k.material, k.vendor_id, k.plant_code, iv.info_category,
           iv.valid_from, iv.valid_to, k.intercompany
    FROM cond
    JOIN (SELECT DISTINCT * FROM info_validity) iv ON iv.source = cond.source AND iv.condition_id = cond.condition_id
    JOIN k ON k.source = iv.source AND k.material = iv.material AND k.plant_code = iv.plant_code
          AND k.vendor_id = iv.vendor_id AND k.item_category = iv.info_category),
u AS (SELECT * FROM p1 UNION ALL SELECT * FROM p2),
mp AS (
    SELECT concat_ws('|', source, doc_id, item_id) AS contract_pk, source, condition_id, sequence, origin,
           condition_type, rate,
           CAST(CASE WHEN currency IN ('JPY', 'KRW') THEN rate * 100 WHEN currency = 'TND' THEN rate / 10
                     ELSE rate END AS DECIMAL(21, 3)) AS rate_scaled,
           currency, pricing_unit, unit, base_unit, doc_id, item_id, ltrim(material, '0') AS material,
           ltrim(vendor_id, '0') AS vendor_id, plant_code, info_category, valid_from, valid_to, intercompany
    FROM u)
SELECT DISTINCT source, condition_id, sequence, origin, condition_type, rate, rate_scaled, currency,
       pricing_unit, unit, base_unit, doc_id, item_id, material, vendor_id, plant_code, info_category,
       valid_from, valid_to
FROM mp WHERE origin = 'A017' AND (info_category IS NULL OR info_category <> '2')
