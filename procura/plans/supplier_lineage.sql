-- Vendor master rows with their suppliers up to the ultimate parent, and lists per vendor.
WITH master AS (
WITH v AS (SELECT DISTINCT * FROM vendor),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY vendor_id
        ORDER BY confirmed_on DESC NULLS LAST, created_on DESC NULLS LAST, source ASC) AS rn
    FROM v)
SELECT vendor_id, source, country, replace(name_1, '‼', '') AS name_1, street, city, postal_code,
       vat_no, account_group, confirmed_on, created_on, master_id,
       CASE WHEN coalesce(posting_block = 'X', false) OR coalesce(purchasing_block = 'X', false)
                 OR coalesce(regexp_full_match(block_function, '[0-9]+'), false)
            THEN 'block' END AS blocked
FROM ranked
WHERE rn = 1
  AND account_group IN ('Z001', 'Z002', 'Z003', 'Z004', 'Z005', 'Z006', 'Z007', 'Z008', 'Z010',
                        'Z014', 'Z101', 'Z104', 'Z106', 'Z201')),
coverage AS (
WITH o AS (SELECT DISTINCT vendor_id, purch_org FROM vendor_org),
f AS (
    SELECT * FROM o
    WHERE ((TRY_CAST(vendor_id AS BIGINT) > 100000 AND TRY_CAST(vendor_id AS BIGINT) < 300000)
           OR starts_with(vendor_id, '9'))
      AND purch_org IS NOT NULL
      AND NOT (starts_with(purch_org, 'AP') OR starts_with(purch_org, 'PO')
               OR starts_with(purch_org, 'XS') OR starts_with(purch_org, 'AE'))),
b AS (SELECT vendor_id, bool_or(coalesce(purchasing_block = 'X', false)) AS blk
      FROM vendor GROUP BY vendor_id),
l AS (SELECT f.vendor_id,
             CASE WHEN coalesce(b.blk, false) THEN f.purch_org || '(X)' ELSE f.purch_org END AS label
      FROM f LEFT JOIN b ON b.vendor_id = f.vendor_id),
g AS (SELECT vendor_id, list_sort(list(DISTINCT label)) AS orgs FROM l GROUP BY vendor_id),
vat AS (SELECT DISTINCT vendor_id, vat_no FROM vendor WHERE vat_no IS NOT NULL)
SELECT g.vendor_id, g.orgs, vat.vat_no
FROM g LEFT JOIN vat ON vat.vendor_id = g.vendor_id),
covered AS (SELECT vendor_id, min(orgs) AS vendor_orgs,
                   coalesce(list_sort(list(vat_no) FILTER (WHERE vat_no IS NOT NULL)), []) AS vendor_vat_nos
            FROM coverage GROUP BY vendor_id),
s AS (SELECT DISTINCT * FROM supplier_record),
company AS (SELECT vendor_id, coalesce(list_sort(list(DISTINCT legal_entity) FILTER (WHERE legal_entity IS NOT NULL)), []) AS codes
            FROM s WHERE record = 'vendor_company' GROUP BY vendor_id),
payee AS (SELECT vendor_id, coalesce(list_sort(list(alt_payee) FILTER (WHERE alt_payee IS NOT NULL)), []) AS payees
          FROM (SELECT DISTINCT * FROM vendor WHERE source = 'EP1') GROUP BY vendor_id),
label AS (SELECT vendor_id, list_sort(list(concat_ws(' - ', self_billing, purch_org))) AS self_billing,
                 list_sort(list(concat_ws(' - ', self_billing_returns, purch_org))) AS self_billing_returns
          FROM (SELECT DISTINCT * FROM vendor_org WHERE source = 'EP1') GROUP BY vendor_id),
bank AS (SELECT vendor_id, coalesce(list_sort(list(DISTINCT bank_country || bank_account)
                                              FILTER (WHERE bank_country || bank_account IS NOT NULL)), []) AS accounts
         FROM s WHERE record = 'vendor_bank' AND source = 'EP1' GROUP BY vendor_id)
SELECT DISTINCT m.vendor_id, v.source AS vendor_source, v.country AS vendor_country, m.name_1 AS vendor_name_1, v.name_2 AS vendor_name_2, v.street AS vendor_street, v.city AS vendor_city, v.region AS vendor_region, v.postal_code AS vendor_postal_code, v.vat_no AS vendor_vat_no, v.account_group AS vendor_account_group, v.confirmed_on AS vendor_confirmed_on, v.created_on AS vendor_created_on, v.alt_payee AS vendor_alt_payee, v.plant_code AS vendor_plant_code, v.master_id AS vendor_master_id, v.posting_block AS vendor_posting_block, v.purchasing_block AS vendor_purchasing_block, v.block_function AS vendor_block_function, m.blocked AS vendor_blocked,
       x.is_valid AS xref_is_valid, x.is_business_active AS xref_is_business_active, x.site_id AS supplier_id,
       si.name AS supplier_name, si.address_1 AS supplier_address_1, si.country AS supplier_country,
       si.global_block AS supplier_global_block, si.register_no AS supplier_register_no,
       si.registration_status AS supplier_registration_status, l.generic_id, g.name AS generic_name,
       g.main_segment AS generic_main_segment, g.account_manager AS generic_account_manager, seg.code AS segment_code,
       up.ultimate_id, u.name AS ultimate_name, u.is_internal AS ultimate_is_internal, u.status AS ultimate_status,
       p.panel_code, p.panel_status,
       CASE WHEN p.panel_code IS NOT NULL
            THEN coalesce(regexp_extract(p.segments, '(CLM|LGT|SEA|ELE|INT|PWT|AFM)', 1), '') END AS panel_business_group,
       covered.vendor_orgs, covered.vendor_vat_nos, company.codes AS vendor_company_codes, payee.payees,
       label.self_billing, label.self_billing_returns, bank.accounts AS bank_accounts
FROM master m
JOIN (SELECT DISTINCT * FROM vendor) v ON v.source = m.source AND v.vendor_id = m.vendor_id
LEFT JOIN s x ON x.record = 'supplier_xref' AND x.source = 'EP1' AND x.vendor_id = m.vendor_id
LEFT JOIN s si ON si.record = 'supplier_site' AND si.site_id = x.site_id
LEFT JOIN s l ON l.record = 'site_generic_link' AND l.site_id = si.site_id
LEFT JOIN s g ON g.record = 'generic_supplier' AND g.generic_id = l.generic_id
LEFT JOIN (SELECT DISTINCT code FROM code_list WHERE record = 'segment') seg ON seg.code = g.main_segment
LEFT JOIN s up ON up.record = 'generic_ultimate_link' AND up.generic_id = l.generic_id
LEFT JOIN s u ON u.record = 'ultimate_supplier' AND u.ultimate_id = up.ultimate_id
LEFT JOIN s p ON p.record = 'supplier_panel' AND NOT p.is_deleted AND 'UL_' || p.panel_code = u.ultimate_id
LEFT JOIN covered ON covered.vendor_id = m.vendor_id
LEFT JOIN company ON company.vendor_id = m.vendor_id
LEFT JOIN payee ON payee.vendor_id = m.vendor_id
LEFT JOIN label ON label.vendor_id = m.vendor_id
LEFT JOIN bank ON bank.vendor_id = m.vendor_id
