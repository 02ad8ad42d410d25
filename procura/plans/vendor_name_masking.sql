-- Vendor names with the listed vendors masked.
WITH r AS (SELECT DISTINCT source, vendor_id, name_1, country FROM vendor)
SELECT source, vendor_id,
       CASE WHEN vendor_id IN ('0000100000', '0000100001') THEN 'DUMMY' ELSE name_1 END AS name_1,
       country
FROM r
