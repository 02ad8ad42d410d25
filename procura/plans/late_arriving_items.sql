-- Item rows per system and extraction month; late means more than 30 days after the document date.
WITH h AS (SELECT DISTINCT source, doc_id, doc_date FROM po_header WHERE doc_date IS NOT NULL),
r AS (SELECT i.source,
             CAST(date_trunc('month', CAST(i.extracted_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
             datediff('day', h.doc_date, CAST(i.extracted_at AT TIME ZONE 'UTC' AS DATE)) AS lag
      FROM po_item i JOIN h ON h.source = i.source AND h.doc_id = i.doc_id)
SELECT source, month, count(*) AS row_count, count(*) FILTER (WHERE lag > 30) AS late_rows,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM r GROUP BY source, month
