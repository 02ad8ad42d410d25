-- Primary-system vendor terms per purchasing organisation.
WITH v AS (SELECT DISTINCT vendor_id, master_id, name_1, country, account_group
           FROM vendor WHERE source = 'EP1'),
o AS (SELECT DISTINCT vendor_id, purch_org, payment_terms, currency, incoterms_1, incoterms_2,
                      deleted, org_block, self_billing
      FROM vendor_org WHERE source = 'EP1' AND purch_org IS NOT NULL)
SELECT v.vendor_id, o.purch_org, v.master_id, v.name_1, v.country, v.account_group,
       o.payment_terms, o.currency, o.incoterms_1, o.incoterms_2, o.deleted, o.org_block,
       o.self_billing
FROM v JOIN o ON o.vendor_id = v.vendor_id
