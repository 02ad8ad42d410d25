-- System code, purchase category and conformity per material group.
WITH g AS (
    SELECT material_group,
           CASE WHEN length(material_group) >= 6 THEN substr(material_group, 1, 6)
                ELSE rpad(material_group, 6, '-') END AS system_code,
           count(*) AS item_rows
    FROM po_item GROUP BY material_group)
SELECT material_group, system_code, replace(material_group, '-', '') AS purchase_category,
       CAST(coalesce(length(system_code) = 6, false) AS INTEGER) AS conformity_ok, item_rows
FROM g
