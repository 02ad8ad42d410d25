-- Purchasing organisations (centrally blocked ones marked) and VAT numbers per vendor.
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
FROM g LEFT JOIN vat ON vat.vendor_id = g.vendor_id
