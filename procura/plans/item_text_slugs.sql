-- Slug and label per distinct item short text.
WITH t AS (SELECT DISTINCT short_text FROM po_item),
k AS (SELECT short_text, regexp_replace(short_text, '[^A-Za-z0-9_\s]', '', 'g') AS kept FROM t),
s AS (SELECT short_text, kept,
             regexp_replace(regexp_replace(lower(regexp_replace(kept, '_+', ' ', 'g')),
                                           '^\s+|\s+$', '', 'g'), '\s', '_', 'g') AS slug
      FROM k)
SELECT short_text, slug, CASE WHEN short_text IS NULL OR kept = '' THEN 'none' ELSE slug END AS label
FROM s
