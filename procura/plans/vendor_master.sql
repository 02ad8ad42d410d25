-- Newest vendor record per vendor id across systems, restricted to allowed account groups.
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
                        'Z014', 'Z101', 'Z104', 'Z106', 'Z201')
