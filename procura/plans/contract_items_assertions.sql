-- Build assertions on contract items joined to their plants.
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
j AS (SELECT ci.pk, p.plant_name, p.bg_name, p.division_name, p.subdivision_name
      FROM ci JOIN plant p ON p.plant_code = ci.plant_code),
k AS (SELECT pk, count(*) AS n FROM j GROUP BY pk),
a AS (
    SELECT 'pk_unique' AS assertion, CAST(coalesce(sum(n) FILTER (WHERE pk IS NULL OR n > 1), 0) AS BIGINT) AS violations FROM k
    UNION ALL SELECT 'plant_name_not_null', count(*) FILTER (WHERE plant_name IS NULL) FROM j
    UNION ALL SELECT 'bg_name_not_null', count(*) FILTER (WHERE bg_name IS NULL) FROM j
    UNION ALL SELECT 'division_name_not_null', count(*) FILTER (WHERE division_name IS NULL) FROM j
    UNION ALL SELECT 'subdivision_name_not_null', count(*) FILTER (WHERE subdivision_name IS NULL) FROM j)
SELECT assertion, violations, violations = 0 AS passed FROM a
