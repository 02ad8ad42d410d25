-- Rows whose item key first appears on their own extraction date (rows with null key parts always).
WITH b AS (SELECT *, CAST(extracted_at AT TIME ZONE 'UTC' AS DATE) AS batch_date FROM po_item),
f AS (SELECT source, doc_id, item_id, min(batch_date) AS first_date FROM b
      WHERE source IS NOT NULL AND doc_id IS NOT NULL AND item_id IS NOT NULL
      GROUP BY source, doc_id, item_id)
SELECT b.* FROM b
LEFT JOIN f ON f.source = b.source AND f.doc_id = b.doc_id AND f.item_id = b.item_id
WHERE f.first_date IS NULL OR b.batch_date = f.first_date
