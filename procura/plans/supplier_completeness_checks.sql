-- Completeness verdicts per vendor record; blocked and one-time vendors exempt where allowed.
WITH r AS (SELECT DISTINCT * FROM vendor),
e AS (
    SELECT *,
           coalesce(posting_block = 'X', false) OR coalesce(purchasing_block = 'X', false)
           OR coalesce(regexp_full_match(block_function, '[0-9]+'), false)
           OR coalesce(contains(lower(name_1), 'one') AND contains(lower(name_1), 'time')
                       AND contains(lower(name_1), 'vendor'), false) AS exempt
    FROM r)
SELECT source, vendor_id,
       CAST(country IS NOT NULL AS INTEGER) AS country_ok,
       CAST(name_1 IS NOT NULL AS INTEGER) AS name_ok,
       CAST(city IS NOT NULL OR exempt AS INTEGER) AS city_ok,
       CAST(postal_code IS NOT NULL OR exempt AS INTEGER) AS postal_code_ok,
       CAST(street IS NOT NULL OR exempt AS INTEGER) AS street_ok,
       CAST(vat_no IS NOT NULL OR exempt AS INTEGER) AS vat_ok
FROM e
