-- EUR value of order lines at the latest rate on or before their document date.
WITH cur AS (SELECT * FROM po_item QUALIFY row_number() OVER (PARTITION BY source, doc_id, item_id ORDER BY extracted_at DESC) = 1),
h AS (SELECT DISTINCT source, doc_id, doc_date, currency FROM po_header
      WHERE doc_type IS NOT NULL AND doc_type NOT IN ('ZRA', 'LPA', 'ZMK')),
r AS (SELECT source, from_currency, date, min(exchange_rate) AS rate FROM exchange_rate
      WHERE type = 'M' AND to_currency = 'EUR' GROUP BY ALL
      UNION ALL SELECT DISTINCT source, 'EUR', doc_date, 1 FROM h WHERE currency = 'EUR'),
l AS (SELECT c.source, c.doc_id, c.item_id, h.doc_date, h.currency, c.net_value
      FROM cur c JOIN h ON h.source = c.source AND h.doc_id = c.doc_id)
SELECT l.*, r.date AS rate_date, date_diff('day', r.date, l.doc_date)::INTEGER AS days_old, r.rate AS exchange_rate,
       CAST(round(l.net_value * r.rate, 2) AS DECIMAL(18, 2)) AS value_eur
FROM l ASOF LEFT JOIN r ON r.source = l.source AND r.from_currency = l.currency AND r.date <= l.doc_date
