-- Unit price range per material and document currency over current undeleted priced lines.
WITH cur AS (SELECT * FROM po_item QUALIFY row_number() OVER (PARTITION BY source, doc_id, item_id ORDER BY extracted_at DESC) = 1),
l AS (SELECT source, doc_id, material, CAST(net_price AS DOUBLE) / CAST(price_unit AS DOUBLE) AS up
      FROM cur WHERE deleted IS NULL AND material IS NOT NULL AND net_price IS NOT NULL AND price_unit > 0),
h AS (SELECT DISTINCT source, doc_id, currency FROM po_header)
SELECT l.material, h.currency, count(*) AS lines, min(up) AS min_unit_price,
       max(up) AS max_unit_price, avg(up) AS avg_unit_price
FROM l JOIN h ON h.source = l.source AND h.doc_id = l.doc_id
GROUP BY l.material, h.currency
