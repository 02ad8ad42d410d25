-- Materials with at least one percent of all item rows.
WITH t AS (SELECT count(*) AS total FROM po_item),
c AS (SELECT material, count(*) AS n FROM po_item WHERE material IS NOT NULL GROUP BY material)
SELECT material, CAST(n AS DOUBLE) / total AS approx_share FROM c, t
WHERE CAST(n AS DOUBLE) / total >= 0.01
