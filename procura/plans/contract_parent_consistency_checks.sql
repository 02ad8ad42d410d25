-- Scheduling-agreement items compared with their parent contract item.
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
    FROM h JOIN cur c ON c.source = h.source AND c.doc_id = h.doc_id),
j AS (SELECT c.*, p.pk AS p_pk, p.tax_code AS p_tax, p.incoterms AS p_inco, p.payment_terms AS p_pay,
             p.deleted AS p_del, p.shipping AS p_ship, p.self_billing AS p_sb
      FROM ci c LEFT JOIN ci p ON p.source = c.source AND p.doc_id = c.parent_doc AND p.item_id = c.parent_item)
SELECT pk, doc_type,
       CASE WHEN doc_type = 'ZRA' THEN NULL ELSE CAST(tax_code IS NOT DISTINCT FROM p_tax AS INTEGER) END AS tax_ok,
       CASE WHEN doc_type = 'ZRA' THEN NULL ELSE CAST(incoterms IS NOT DISTINCT FROM p_inco AS INTEGER) END AS incoterms_ok,
       CASE WHEN doc_type = 'ZRA' THEN NULL ELSE CAST(payment_terms IS NOT DISTINCT FROM p_pay AS INTEGER) END AS payment_terms_ok,
       CASE WHEN doc_type = 'ZRA' THEN NULL ELSE CAST((deleted IS NULL) = (p_del IS NULL) AS INTEGER) END AS deletion_ok,
       CASE WHEN doc_type = 'ZRA' THEN NULL ELSE CAST(shipping IS NOT DISTINCT FROM p_ship AS INTEGER) END AS shipping_ok,
       CASE WHEN doc_type = 'ZRA' THEN NULL ELSE CAST(self_billing IS NOT DISTINCT FROM p_sb AS INTEGER) END AS self_billing_ok
FROM j
