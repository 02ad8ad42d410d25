-- Sorted payment terms per vendor over its organisation rows, duplicates kept.
WITH r AS (SELECT DISTINCT * FROM vendor_org)
SELECT vendor_id,
       coalesce(list_sort(list(payment_terms) FILTER (WHERE payment_terms IS NOT NULL)),
                []::VARCHAR[]) AS payment_terms,
       count(*) AS org_rows
FROM r GROUP BY vendor_id
