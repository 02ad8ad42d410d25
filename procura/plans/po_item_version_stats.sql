-- Per system: rows, distinct whole rows, item keys, keys with several versions, exact repeats.
WITH r AS (SELECT source, count(*) AS row_count FROM po_item GROUP BY source),
d AS (SELECT source, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM po_item) GROUP BY source),
v AS (SELECT source, doc_id, item_id, count(DISTINCT extracted_at) AS versions
      FROM po_item GROUP BY source, doc_id, item_id),
k AS (SELECT source, count(*) AS keys, count(*) FILTER (WHERE versions > 1) AS multi_version_keys
      FROM v GROUP BY source)
SELECT r.source, r.row_count, d.distinct_rows, k.keys, k.multi_version_keys,
       r.row_count - d.distinct_rows AS exact_repeats
FROM r JOIN d ON d.source = r.source JOIN k ON k.source = r.source
