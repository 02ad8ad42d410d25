-- Vendors in two or more systems whose names or countries disagree (null equals null).
WITH r AS (SELECT DISTINCT source, vendor_id, name_1, country FROM vendor),
g AS (
    SELECT vendor_id,
           list_sort(list(DISTINCT source)) AS sources,
           coalesce(list_sort(list(DISTINCT name_1) FILTER (WHERE name_1 IS NOT NULL)), []::VARCHAR[]) AS names,
           coalesce(list_sort(list(DISTINCT country) FILTER (WHERE country IS NOT NULL)), []::VARCHAR[]) AS countries,
           count(DISTINCT name_1) + max(CASE WHEN name_1 IS NULL THEN 1 ELSE 0 END) AS n_names,
           count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) AS n_countries,
           count(DISTINCT source) AS n_sources
    FROM r GROUP BY vendor_id)
SELECT vendor_id, sources, names, countries
FROM g WHERE n_sources >= 2 AND (n_names > 1 OR n_countries > 1)
