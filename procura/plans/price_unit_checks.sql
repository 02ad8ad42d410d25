-- Unit and base unit completeness per distinct price line.
SELECT DISTINCT source, condition_id, sequence, unit, base_unit,
       CAST(coalesce(unit <> '', false) AS INTEGER) AS unit_ok,
       CAST(coalesce(base_unit <> '', false) AS INTEGER) AS base_unit_ok
FROM condition_item
