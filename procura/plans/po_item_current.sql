-- Latest extracted version of every item.
WITH cur AS (SELECT * FROM po_item QUALIFY row_number() OVER (PARTITION BY source, doc_id, item_id ORDER BY extracted_at DESC) = 1)
SELECT * FROM cur
