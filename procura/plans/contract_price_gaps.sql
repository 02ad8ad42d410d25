-- Periods within a contract item's validity on which no price holds.
WITH items AS (
WITH cur AS (SELECT * FROM po_item QUALIFY row_number() OVER (PARTITION BY source, doc_id, item_id ORDER BY extracted_at DESC) = 1),
h AS (SELECT DISTINCT source, doc_id, doc_type, vendor_id, purch_group, payment_terms, incoterms_1, incoterms_2, valid_from, valid_to
      FROM po_header WHERE doc_type IN ('ZRA', 'LPA')),
ci AS (
    SELECT concat_ws('|', c.source, c.doc_id, c.item_id) AS pk, c.source, c.doc_id, c.item_id, h.doc_type,
           h.vendor_id, h.purch_group, h.payment_terms, concat_ws('_', h.incoterms_1, h.incoterms_2) AS incoterms,
           h.valid_from, h.valid_to, c.material,
           concat_ws('_', c.plant_code, CASE WHEN regexp_full_match(c.material, '[0-9]+') THEN ltrim(c.material, '0')
                                             ELSE c.material END) AS material_id,
           c.material_group, c.plant_code, c.item_category, c.deleted, c.tax_code, c.shipping, c.self_billing,
           c.parent_doc, c.parent_item,
           CASE WHEN h.valid_from <= DATE '2025-01-01' AND DATE '2025-01-01' <= h.valid_to AND c.deleted IS NULL
                THEN 'Active' ELSE 'Pasive' END AS status
    FROM h JOIN cur c ON c.source = h.source AND c.doc_id = h.doc_id)
SELECT * FROM ci),
prices AS (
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
SELECT DISTINCT * FROM mp WHERE origin = 'A016' OR (origin = 'A017' AND info_category = '2')),
i AS (SELECT DISTINCT pk, vendor_id, material, plant_code, valid_from, valid_to FROM items
      WHERE doc_type = 'ZRA' AND deleted IS NULL AND valid_from <= valid_to),
p AS (SELECT DISTINCT contract_pk AS pk, valid_from, valid_to FROM prices
      WHERE condition_type = 'PB00' AND rate IS NOT NULL AND valid_from <= valid_to),
starts AS (SELECT pk, valid_from AS day FROM i UNION SELECT i.pk, p.valid_to + 1 FROM i JOIN p ON p.pk = i.pk),
gaps AS (
    SELECT i.*, s.day AS gap_from,
           least(i.valid_to, coalesce((SELECT min(p.valid_from) - 1 FROM p WHERE p.pk = i.pk AND p.valid_from > s.day), i.valid_to)) AS gap_to
    FROM i JOIN starts s ON s.pk = i.pk AND s.day BETWEEN i.valid_from AND i.valid_to
    WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.pk = i.pk AND s.day BETWEEN p.valid_from AND p.valid_to))
SELECT pk, vendor_id, material, plant_code, gap_from, gap_to, CAST(gap_to - gap_from + 1 AS INTEGER) AS days,
       CASE WHEN gap_from = valid_from AND gap_to = valid_to THEN 'none' WHEN gap_from = valid_from THEN 'start'
            WHEN gap_to = valid_to THEN 'end' ELSE 'middle' END AS kind
FROM gaps
