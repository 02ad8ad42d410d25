-- Follow alternative-payee links within a system until the chain ends or repeats.
WITH RECURSIVE n AS (SELECT DISTINCT source, vendor_id, alt_payee FROM vendor),
walk(source, vendor_id, cur, hops, visited) AS (
    SELECT source, vendor_id, vendor_id, 0, [vendor_id] FROM n
    UNION ALL
    SELECT w.source, w.vendor_id, m.vendor_id, w.hops + 1, list_append(w.visited, m.vendor_id)
    FROM walk w
    JOIN n c ON c.source = w.source AND c.vendor_id = w.cur
    JOIN n m ON m.source = c.source AND m.vendor_id = c.alt_payee
    WHERE NOT list_contains(w.visited, m.vendor_id)),
last AS (
    SELECT source, vendor_id, arg_max(cur, hops) AS final_payee, max(hops) AS hops,
           arg_max(visited, hops) AS visited
    FROM walk GROUP BY source, vendor_id)
SELECT l.source, l.vendor_id, l.final_payee, CAST(l.hops AS INTEGER) AS hops,
       coalesce(f.alt_payee IS NOT NULL AND m.vendor_id IS NOT NULL
                AND list_contains(l.visited, f.alt_payee), false) AS cyclic
FROM last l
JOIN n f ON f.source = l.source AND f.vendor_id = l.final_payee
LEFT JOIN n m ON m.source = f.source AND m.vendor_id = f.alt_payee
