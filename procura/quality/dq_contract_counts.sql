-- Controlled, OK and KO contract items per plant and live contract control.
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
dflt AS (SELECT * FROM plant QUALIFY row_number() OVER (PARTITION BY plant_code ORDER BY source) = 1),
located AS (
    SELECT ci.*,
           CASE WHEN o.plant_code IS NOT NULL THEN o.bg_name ELSE d.bg_name END AS bg_name,
           CASE WHEN o.plant_code IS NOT NULL THEN o.bau_activity ELSE d.bau_activity END AS bau_activity,
           EXISTS (SELECT 1 FROM material_record m WHERE m.record = 'plant_material' AND m.is_obsolete_material
                   AND m.plant_code = ci.plant_code AND m.material = ci.material) AS obsolete
    FROM ci JOIN dflt d ON d.plant_code = ci.plant_code
    LEFT JOIN plant o ON o.plant_code = ci.plant_code AND o.source = ci.source),
parented AS (
    SELECT l.*, p.tax_code AS p_tax_code, p.incoterms AS p_incoterms, p.payment_terms AS p_payment_terms,
           p.deleted AS p_deleted, p.shipping AS p_shipping, p.self_billing AS p_self_billing
    FROM located l LEFT JOIN located p
      ON p.source = l.source AND p.doc_id = l.parent_doc AND p.item_id = l.parent_item),
vend AS (SELECT DISTINCT source, vendor_id, account_group,
                coalesce(posting_block = 'X', false) OR coalesce(purchasing_block = 'X', false)
                OR coalesce(regexp_full_match(block_function, '[0-9]+'), false) AS vendor_blocked,
                true AS has_vendor
         FROM vendor),
grouped AS (
    SELECT x.*, v.account_group, v.vendor_blocked, v.has_vendor
    FROM parented x LEFT JOIN vend v ON v.source = x.source AND v.vendor_id = x.vendor_id
    WHERE x.bg_name IN ('CLM', 'LGT', 'SEA', 'ELE', 'INT', 'PWT')),
g13 AS (SELECT material, vendor_id, plant_code, doc_type, bg_name,
               count(*) FILTER (WHERE deleted IS NULL) AS open_items
        FROM grouped GROUP BY material, vendor_id, plant_code, doc_type, bg_name),
g14 AS (SELECT material, bg_name, min(material_group) AS mg_min, max(material_group) AS mg_max,
               count(*) FILTER (WHERE material_group IS NULL) AS mg_nulls, count(*) AS mg_rows
        FROM grouped GROUP BY material, bg_name),
scored AS (
    SELECT g.*, a.open_items, b.mg_min, b.mg_max, b.mg_nulls, b.mg_rows
    FROM grouped g
    JOIN g13 a ON a.material IS NOT DISTINCT FROM g.material AND a.vendor_id IS NOT DISTINCT FROM g.vendor_id
              AND a.plant_code IS NOT DISTINCT FROM g.plant_code AND a.doc_type IS NOT DISTINCT FROM g.doc_type
              AND a.bg_name = g.bg_name
    JOIN g14 b ON b.material IS NOT DISTINCT FROM g.material AND b.bg_name = g.bg_name),
live_rows AS (
    SELECT * FROM control_registry
    WHERE dataset = 'contract_agreement'
      AND TRY_CAST(regexp_extract(regexp_replace(implementation_status, '^\s+|\s+$', '', 'g'),
                                  '^([0-9]+)\s*-', 1) AS BIGINT) > 3),
live AS (SELECT DISTINCT control_name, upper(replace(switch, 'bg_', '')) AS bg
         FROM (UNPIVOT live_rows ON bg_clm, bg_lgt, bg_sea, bg_ele, bg_int, bg_pwt INTO NAME switch VALUE enabled)
         WHERE enabled),
controls AS (SELECT DISTINCT control_name FROM live WHERE control_name IN ('contract_material_group_completeness', 'contract_incoterms_completeness', 'contract_payment_terms_completeness', 'contract_valid_to_completeness', 'contract_valid_from_completeness', 'contract_valid_from_accuracy', 'contract_valid_to_accuracy', 'contract_self_billing_tax_consistency', 'contract_material_group_accuracy', 'contract_parent_tax_consistency', 'contract_parent_incoterms_consistency', 'contract_parent_payment_terms_consistency', 'contract_open_item_uniqueness', 'contract_material_group_consistency', 'contract_vendor_block_consistency', 'contract_obsolete_material_consistency', 'contract_parent_deletion_consistency', 'contract_parent_shipping_consistency', 'contract_parent_self_billing_consistency', 'contract_intercompany_consistency', 'contract_production_plant_consistency')),
v AS (
    SELECT s.plant_code, c.control_name,
           CASE WHEN EXISTS (SELECT 1 FROM live l WHERE l.control_name = c.control_name AND l.bg = s.bg_name) THEN
               CASE c.control_name
                   WHEN 'contract_material_group_completeness' THEN CASE WHEN coalesce(coalesce(material_group <> '', false), false) THEN 1 ELSE 0 END
                   WHEN 'contract_incoterms_completeness' THEN CASE WHEN coalesce(coalesce(incoterms <> '', false), false) THEN 1 ELSE 0 END
                   WHEN 'contract_payment_terms_completeness' THEN CASE WHEN coalesce(coalesce(payment_terms <> '', false), false) THEN 1 ELSE 0 END
                   WHEN 'contract_valid_to_completeness' THEN CASE WHEN coalesce(valid_to IS NOT NULL, false) THEN 1 ELSE 0 END
                   WHEN 'contract_valid_from_completeness' THEN CASE WHEN coalesce(valid_from IS NOT NULL, false) THEN 1 ELSE 0 END
                   WHEN 'contract_valid_from_accuracy' THEN CASE WHEN coalesce(coalesce(valid_from > DATE '1990-01-01' AND valid_from < DATE '2100-12-31', false), false) THEN 1 ELSE 0 END
                   WHEN 'contract_valid_to_accuracy' THEN CASE WHEN coalesce(coalesce(valid_to < DATE '2100-12-31', false), false) THEN 1 ELSE 0 END
                   WHEN 'contract_self_billing_tax_consistency' THEN CASE WHEN coalesce(self_billing IS DISTINCT FROM 'X' OR coalesce(tax_code <> '', false), false) THEN 1 ELSE 0 END
                   WHEN 'contract_material_group_accuracy' THEN CASE WHEN coalesce(material_group IS DISTINCT FROM '150101', false) THEN 1 ELSE 0 END
                   WHEN 'contract_parent_tax_consistency' THEN CASE WHEN coalesce(doc_type = 'ZRA', false) THEN NULL ELSE CASE WHEN coalesce(tax_code IS NOT DISTINCT FROM p_tax_code, false) THEN 1 ELSE 0 END END
                   WHEN 'contract_parent_incoterms_consistency' THEN CASE WHEN coalesce(doc_type = 'ZRA', false) THEN NULL ELSE CASE WHEN coalesce(incoterms IS NOT DISTINCT FROM p_incoterms, false) THEN 1 ELSE 0 END END
                   WHEN 'contract_parent_payment_terms_consistency' THEN CASE WHEN coalesce(doc_type = 'ZRA', false) THEN NULL ELSE CASE WHEN coalesce(payment_terms IS NOT DISTINCT FROM p_payment_terms, false) THEN 1 ELSE 0 END END
                   WHEN 'contract_open_item_uniqueness' THEN CASE WHEN coalesce(open_items <= 1, false) THEN 1 ELSE 0 END
                   WHEN 'contract_material_group_consistency' THEN CASE WHEN coalesce(material IS NOT NULL AND ((mg_nulls = 0 AND mg_min = mg_max) OR mg_nulls = mg_rows), false) THEN 1 ELSE 0 END
                   WHEN 'contract_vendor_block_consistency' THEN CASE WHEN coalesce(has_vendor IS NULL OR NOT vendor_blocked OR deleted IS NOT NULL, false) THEN 1 ELSE 0 END
                   WHEN 'contract_obsolete_material_consistency' THEN CASE WHEN NOT obsolete OR deleted IS NOT NULL THEN 1 ELSE 0 END
                   WHEN 'contract_parent_deletion_consistency' THEN CASE WHEN coalesce(doc_type = 'ZRA', false) THEN NULL ELSE CASE WHEN coalesce((deleted IS NULL) = (p_deleted IS NULL), false) THEN 1 ELSE 0 END END
                   WHEN 'contract_parent_shipping_consistency' THEN CASE WHEN coalesce(doc_type = 'ZRA', false) THEN NULL ELSE CASE WHEN coalesce(shipping IS NOT DISTINCT FROM p_shipping, false) THEN 1 ELSE 0 END END
                   WHEN 'contract_parent_self_billing_consistency' THEN CASE WHEN coalesce(doc_type = 'ZRA', false) THEN NULL ELSE CASE WHEN coalesce(self_billing IS NOT DISTINCT FROM p_self_billing, false) THEN 1 ELSE 0 END END
                   WHEN 'contract_intercompany_consistency' THEN CASE WHEN coalesce(deleted IS NOT NULL, false) THEN NULL ELSE CASE WHEN coalesce(account_group IS NOT NULL AND purch_group IS NOT NULL AND ((account_group = 'Z007') = (purch_group = '10A')), false) THEN 1 ELSE 0 END END
                   WHEN 'contract_production_plant_consistency' THEN CASE WHEN coalesce(deleted IS NOT NULL, false) THEN NULL ELSE CASE WHEN coalesce(coalesce(bau_activity IN ('Production JIT', 'Production non JIT'), false), false) THEN 1 ELSE 0 END END
               END
           END AS verdict
    FROM scored s CROSS JOIN controls c)
SELECT plant_code, control_name, count(verdict) AS controlled_lines,
       count(*) FILTER (WHERE verdict = 1) AS ok_lines, count(*) FILTER (WHERE verdict = 0) AS ko_lines
FROM v GROUP BY plant_code, control_name
