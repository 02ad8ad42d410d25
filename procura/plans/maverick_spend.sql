-- Order lines bought outside an agreement valid for the same material and plant that day.
WITH cur AS (SELECT * FROM po_item QUALIFY row_number() OVER (PARTITION BY source, doc_id, item_id ORDER BY extracted_at DESC) = 1),
oh AS (SELECT DISTINCT source, doc_id, doc_date, currency FROM po_header
       WHERE doc_type IS NOT NULL AND doc_type NOT IN ('ZRA', 'LPA', 'ZMK')),
ah AS (SELECT DISTINCT source, doc_id, valid_from, valid_to FROM po_header WHERE doc_type IN ('ZRA', 'LPA')),
l AS (SELECT c.source, c.doc_id, c.item_id, c.material, c.plant_code, oh.doc_date, c.net_value, oh.currency
      FROM cur c JOIN oh ON oh.source = c.source AND oh.doc_id = c.doc_id
      WHERE c.deleted IS NULL AND c.parent_doc IS NULL),
a AS (SELECT c.source, c.material, c.plant_code, ah.valid_from, ah.valid_to
      FROM cur c JOIN ah ON ah.source = c.source AND ah.doc_id = c.doc_id WHERE c.deleted IS NULL)
SELECT l.source, l.doc_id, l.item_id, l.material, l.plant_code, l.doc_date, l.net_value, l.currency,
       count(*) AS agreements
FROM l JOIN a ON a.source = l.source AND a.material = l.material AND a.plant_code = l.plant_code
             AND a.valid_from <= l.doc_date AND l.doc_date <= a.valid_to
GROUP BY l.source, l.doc_id, l.item_id, l.material, l.plant_code, l.doc_date, l.net_value, l.currency
