-- ERP terms beside master-data terms of the same supplier, organisation and legal entity.
WITH terms AS (
WITH s AS (SELECT DISTINCT * FROM supplier_record)
SELECT o.supplier_country_key, split_part(o.supplier_country_key, '|', 1) AS master_id, o.purch_org, o.purchasing_block,
       o.payment_terms, o.currency, o.incoterms, o.incoterm_location, e.legal_entity, e.payment_method, e.reconciliation_account
FROM s o
LEFT JOIN s e ON e.record = 'entity_spec' AND e.supplier_country_key = o.supplier_country_key
WHERE o.record = 'org_spec' AND o.purch_org IN (SELECT code FROM code_list WHERE record = 'purch_org' AND status = 'Valid')),
erp AS (
    SELECT DISTINCT v.vendor_id, v.master_id, o.purch_org, c.legal_entity, v.name_1, v.country, v.account_group, o.payment_terms,
           o.currency, o.incoterms_1, o.incoterms_2, o.deleted, o.org_block, o.self_billing, c.payment_methods, c.reconciliation_account
    FROM vendor v
    JOIN vendor_org o ON o.vendor_id = v.vendor_id AND o.source = 'EP1' AND o.purch_org IS NOT NULL
    JOIN supplier_record c ON c.vendor_id = v.vendor_id AND c.record = 'vendor_company' AND c.source = 'EP1'
    WHERE v.source = 'EP1')
SELECT DISTINCT concat_ws('|', e.vendor_id, t.supplier_country_key, e.purch_org, e.legal_entity) AS pk, e.vendor_id, e.master_id,
       e.purch_org, e.legal_entity, e.name_1, e.country, e.account_group,
       e.payment_terms AS erp_payment_terms, e.currency AS erp_currency, e.incoterms_1 AS erp_incoterms_1,
       e.incoterms_2 AS erp_incoterms_2, e.deleted AS erp_deleted, e.org_block AS erp_org_block, e.self_billing AS erp_self_billing,
       e.payment_methods AS erp_payment_methods, e.reconciliation_account AS erp_reconciliation_account, t.supplier_country_key,
       t.purchasing_block AS md_purchasing_block, t.payment_terms AS md_payment_terms, t.currency AS md_currency,
       t.incoterms AS md_incoterms, t.incoterm_location AS md_incoterm_location, t.payment_method AS md_payment_method,
       t.reconciliation_account AS md_reconciliation_account
FROM erp e
LEFT JOIN terms t ON t.master_id = e.master_id AND t.purch_org = e.purch_org AND t.legal_entity = e.legal_entity
WHERE e.legal_entity IN (SELECT code FROM code_list WHERE record = 'legal_entity' AND is_valid)
