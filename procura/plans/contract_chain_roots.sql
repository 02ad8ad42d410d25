-- Follow parent agreement references of current items to the root item.
WITH RECURSIVE cur AS (SELECT * FROM po_item QUALIFY row_number() OVER (PARTITION BY source, doc_id, item_id ORDER BY extracted_at DESC) = 1),
n AS (SELECT source, doc_id, item_id, parent_doc, parent_item FROM cur),
walk(source, doc_id, item_id, cd, ci, depth, visited) AS (
    SELECT source, doc_id, item_id, doc_id, item_id, 0, [[doc_id, item_id]]
    FROM n WHERE parent_doc IS NOT NULL AND parent_item IS NOT NULL
    UNION ALL
    SELECT w.source, w.doc_id, w.item_id, m.doc_id, m.item_id, w.depth + 1,
           list_append(w.visited, [m.doc_id, m.item_id])
    FROM walk w
    JOIN n c ON c.source = w.source AND c.doc_id = w.cd AND c.item_id = w.ci
    JOIN n m ON m.source = c.source AND m.doc_id = c.parent_doc AND m.item_id = c.parent_item
    WHERE NOT list_contains(w.visited, [m.doc_id, m.item_id])),
last AS (
    SELECT source, doc_id, item_id, arg_max(cd, depth) AS rd, arg_max(ci, depth) AS ri,
           max(depth) AS depth, arg_max(visited, depth) AS visited
    FROM walk GROUP BY source, doc_id, item_id)
SELECT l.source, l.doc_id, l.item_id, l.rd AS root_doc, l.ri AS root_item,
       CAST(l.depth AS INTEGER) AS depth,
       coalesce(f.parent_doc IS NOT NULL AND f.parent_item IS NOT NULL AND m.doc_id IS NULL, false) AS broken,
       coalesce(f.parent_doc IS NOT NULL AND f.parent_item IS NOT NULL AND m.doc_id IS NOT NULL
                AND list_contains(l.visited, [m.doc_id, m.item_id]), false) AS cyclic
FROM last l
JOIN n f ON f.source = l.source AND f.doc_id = l.rd AND f.item_id = l.ri
LEFT JOIN n m ON m.source = f.source AND m.doc_id = f.parent_doc AND m.item_id = f.parent_item
