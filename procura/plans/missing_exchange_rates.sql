-- Source, currency and day of order lines that have no EUR rate.
WITH cur AS (SELECT * FROM po_item QUALIFY row_number() OVER (PARTITION BY source, doc_id, item_id ORDER BY extracted_at DESC) = 1),
h AS (SELECT DISTINCT source, doc_id, doc_date, currency FROM po_header
      WHERE doc_type IS NOT NULL AND doc_type NOT IN ('ZRA', 'LPA', 'ZMK')
        AND currency IS NOT NULL AND currency <> 'EUR' AND doc_date > DATE '2020-01-01'),
l AS (SELECT c.source, h.currency, h.doc_date, c.net_value FROM cur c JOIN h ON h.source = c.source AND h.doc_id = c.doc_id),
r AS (SELECT DISTINCT source, from_currency, date FROM exchange_rate WHERE type = 'M' AND to_currency = 'EUR')
SELECT l.source, l.currency, l.doc_date, count(*) AS lines, CAST(sum(l.net_value) AS DECIMAL(28, 2)) AS net_value_sum
FROM l WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.source = l.source AND r.from_currency = l.currency AND r.date = l.doc_date)
GROUP BY l.source, l.currency, l.doc_date
