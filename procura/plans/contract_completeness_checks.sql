-- Completeness verdicts per contract item.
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
SELECT pk,
       CAST(coalesce(material_group IS NOT NULL AND material_group <> '', false) AS INTEGER) AS material_group_ok,
       CAST(coalesce(incoterms <> '', false) AS INTEGER) AS incoterms_ok,
       CAST(coalesce(payment_terms IS NOT NULL AND payment_terms <> '', false) AS INTEGER) AS payment_terms_ok,
       CAST(valid_to IS NOT NULL AS INTEGER) AS valid_to_ok,
       CAST(valid_from IS NOT NULL AS INTEGER) AS valid_from_ok
FROM ci
