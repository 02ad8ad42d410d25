-- Current items failing a header, plant or value check, with their reasons.
WITH cur AS (SELECT * FROM po_item QUALIFY row_number() OVER (PARTITION BY source, doc_id, item_id ORDER BY extracted_at DESC) = 1),
h AS (SELECT DISTINCT source, doc_id FROM po_header),
p AS (SELECT DISTINCT plant_code FROM plant),
c AS (
    SELECT cur.source, cur.doc_id, cur.item_id,
           list_sort(list_filter([
               CASE WHEN h.doc_id IS NULL THEN 'no_header' END,
               CASE WHEN cur.plant_code IS NULL THEN 'null_plant' END,
               CASE WHEN cur.plant_code IS NOT NULL AND p.plant_code IS NULL THEN 'unknown_plant' END,
               CASE WHEN cur.order_quantity IS NULL OR cur.net_value IS NULL OR cur.net_value < 0
                    THEN 'bad_value' END], lambda x: x IS NOT NULL)) AS reasons
    FROM cur
    LEFT JOIN h ON h.source = cur.source AND h.doc_id = cur.doc_id
    LEFT JOIN p ON p.plant_code = cur.plant_code)
SELECT source, doc_id, item_id, reasons FROM c WHERE len(reasons) > 0
