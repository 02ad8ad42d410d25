-- Final current item table after the whole extract has streamed in: the latest version per item.
WITH cur AS (SELECT * FROM po_item QUALIFY row_number() OVER (PARTITION BY source, doc_id, item_id ORDER BY extracted_at DESC) = 1)
SELECT * FROM cur
