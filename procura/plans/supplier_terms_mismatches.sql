-- Terms that differ between the ERP and supplier master data.
WITH r AS (SELECT DISTINCT * FROM supplier_record),
v AS (SELECT DISTINCT vendor_id, master_id FROM vendor WHERE source = 'EP1'),
org AS (
    SELECT v.vendor_id, o.purch_org AS unit, m.supplier_country_key, o.org_block, o.payment_terms, o.currency, o.incoterms_1, o.incoterms_2,
           m.purchasing_block, m.payment_terms AS m_terms, m.currency AS m_currency, m.incoterms, m.incoterm_location
    FROM (SELECT DISTINCT * FROM vendor_org WHERE source = 'EP1') o
    JOIN v ON v.vendor_id = o.vendor_id
    LEFT JOIN r m ON m.record = 'org_spec' AND m.purch_org = o.purch_org AND split_part(m.supplier_country_key, '|', 1) = v.master_id
    WHERE o.purch_org IN (SELECT code FROM code_list WHERE record = 'purch_org' AND status = 'Valid')),
entity AS (
    SELECT v.vendor_id, c.legal_entity AS unit, m.supplier_country_key, c.payment_methods, c.reconciliation_account,
           m.payment_method, m.reconciliation_account AS m_account
    FROM r c
    JOIN v ON v.vendor_id = c.vendor_id
    LEFT JOIN r m ON m.record = 'entity_spec' AND m.legal_entity = c.legal_entity AND split_part(m.supplier_country_key, '|', 1) = v.master_id
    WHERE c.record = 'vendor_company' AND c.source = 'EP1'
      AND c.legal_entity IN (SELECT code FROM code_list WHERE record = 'legal_entity' AND is_valid)),
terms AS (
    SELECT vendor_id, 'organisation' AS level, unit, supplier_country_key, 'purchasing_block' AS term, org_block AS erp_value, purchasing_block AS master_value FROM org
    UNION ALL SELECT vendor_id, 'organisation', unit, supplier_country_key, 'payment_terms', payment_terms, m_terms FROM org
    UNION ALL SELECT vendor_id, 'organisation', unit, supplier_country_key, 'currency', currency, m_currency FROM org
    UNION ALL SELECT vendor_id, 'organisation', unit, supplier_country_key, 'incoterms', incoterms_1, incoterms FROM org
    UNION ALL SELECT vendor_id, 'organisation', unit, supplier_country_key, 'incoterm_location', incoterms_2, incoterm_location FROM org
    UNION ALL SELECT vendor_id, 'entity', unit, supplier_country_key, 'payment_method', payment_methods, payment_method FROM entity
    UNION ALL SELECT vendor_id, 'entity', unit, supplier_country_key, 'reconciliation_account', reconciliation_account, m_account FROM entity)
SELECT * FROM terms
WHERE supplier_country_key IS NOT NULL AND trim(coalesce(erp_value, '')) <> trim(coalesce(master_value, ''))
UNION ALL
SELECT DISTINCT vendor_id, level, unit, NULL, 'missing', NULL, NULL FROM terms WHERE supplier_country_key IS NULL
