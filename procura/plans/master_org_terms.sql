-- Master-data terms of valid organisations with those of each legal entity.
WITH s AS (SELECT DISTINCT * FROM supplier_record)
SELECT o.supplier_country_key, split_part(o.supplier_country_key, '|', 1) AS master_id, o.purch_org, o.purchasing_block,
       o.payment_terms, o.currency, o.incoterms, o.incoterm_location, e.legal_entity, e.payment_method, e.reconciliation_account
FROM s o
LEFT JOIN s e ON e.record = 'entity_spec' AND e.supplier_country_key = o.supplier_country_key
WHERE o.record = 'org_spec' AND o.purch_org IN (SELECT code FROM code_list WHERE record = 'purch_org' AND status = 'Valid')
