-- Quantity of each contract item that purchase orders have called off.
WITH cur AS (SELECT * FROM po_item QUALIFY row_number() OVER (PARTITION BY source, doc_id, item_id ORDER BY extracted_at DESC) = 1),
h AS (SELECT DISTINCT source, doc_id, doc_type, doc_date FROM po_header),
ci AS (SELECT c.* FROM cur c JOIN h ON h.source = c.source AND h.doc_id = c.doc_id WHERE h.doc_type = 'ZRA'),
calls AS (SELECT c.*, h.doc_date FROM cur c JOIN h ON h.source = c.source AND h.doc_id = c.doc_id
          WHERE c.deleted IS NULL AND h.doc_type IS NOT NULL AND h.doc_type NOT IN ('ZRA', 'LPA', 'ZMK'))
SELECT concat_ws('|', ci.source, ci.doc_id, ci.item_id) AS pk, count(k.doc_id) AS call_offs,
       count(k.doc_id) FILTER (WHERE k.order_unit IS DISTINCT FROM ci.order_unit) AS other_unit_call_offs,
       min(k.doc_date) AS first_call_off, max(k.doc_date) AS last_call_off,
       CAST(coalesce(sum(k.order_quantity) FILTER (WHERE k.doc_id IS NOT NULL AND k.order_unit IS NOT DISTINCT FROM ci.order_unit), 0)
            AS DECIMAL(23, 3)) AS called_quantity,
       ci.order_quantity AS target_quantity,
       CAST(called_quantity AS DOUBLE) / nullif(CAST(ci.order_quantity AS DOUBLE), 0) AS utilisation
FROM ci LEFT JOIN calls k ON k.source = ci.source AND k.parent_doc = ci.doc_id AND k.parent_item = ci.item_id
GROUP BY ci.source, ci.doc_id, ci.item_id, ci.order_quantity
