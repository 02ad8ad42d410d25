-- Verdicts of the live taxonomy controls, counted over all segments.
WITH tax AS (
WITH segment AS (SELECT DISTINCT * FROM code_list WHERE record = 'segment'),
sub AS (SELECT DISTINCT * FROM code_list WHERE record = 'subcommodity'),
com AS (SELECT DISTINCT * FROM code_list WHERE record = 'commodity'),
port AS (SELECT DISTINCT * FROM code_list WHERE record = 'portfolio')
SELECT s.code AS segment_code, s.name AS segment_name, s.status AS segment_status, s.subcommodity_ref,
       s.portfolio_ref, s.is_raw_material, s.valid_from, s.valid_to, sc.code AS subcommodity_code,
       sc.name AS subcommodity_name, sc.commodity_ref, sc.status AS subcommodity_status, c.code AS commodity_code,
       c.name AS commodity_name, p.code AS portfolio_code, p.name AS portfolio_name,
       CASE WHEN length(s.code) >= 6 THEN substr(s.code, 1, 6) ELSE rpad(s.code, 6, '-') END AS system_segment_code
FROM segment s
LEFT JOIN sub sc ON sc.code = s.subcommodity_ref
LEFT JOIN com c ON c.code = sc.commodity_ref
LEFT JOIN port p ON p.code = s.portfolio_ref),
live AS (
    SELECT DISTINCT control_name FROM control_registry
    WHERE dataset = 'taxonomy_hierarchy'
      AND TRY_CAST(regexp_extract(regexp_replace(implementation_status, '^\s+|\s+$', '', 'g'),
                                  '^([0-9]+)\s*-', 1) AS BIGINT) > 3),
controls AS (SELECT control_name FROM live WHERE control_name IN ('taxonomy_segment_name_completeness', 'taxonomy_subcommodity_ref_completeness', 'taxonomy_portfolio_ref_completeness', 'taxonomy_raw_material_completeness', 'taxonomy_valid_from_completeness', 'taxonomy_valid_to_completeness', 'taxonomy_segment_status_completeness', 'taxonomy_subcommodity_code_completeness', 'taxonomy_subcommodity_name_completeness', 'taxonomy_commodity_ref_completeness', 'taxonomy_subcommodity_status_completeness', 'taxonomy_commodity_code_completeness', 'taxonomy_commodity_name_completeness', 'taxonomy_portfolio_code_completeness', 'taxonomy_portfolio_name_completeness', 'taxonomy_system_code_conformity')),
v AS (
    SELECT c.control_name,
           CASE c.control_name
               WHEN 'taxonomy_segment_name_completeness' THEN CASE WHEN coalesce(s.segment_name IS NOT NULL, false) THEN 1 ELSE 0 END
               WHEN 'taxonomy_subcommodity_ref_completeness' THEN CASE WHEN coalesce(s.subcommodity_ref IS NOT NULL, false) THEN 1 ELSE 0 END
               WHEN 'taxonomy_portfolio_ref_completeness' THEN CASE WHEN coalesce(s.portfolio_ref IS NOT NULL, false) THEN 1 ELSE 0 END
               WHEN 'taxonomy_raw_material_completeness' THEN CASE WHEN coalesce(s.is_raw_material IS NOT NULL, false) THEN 1 ELSE 0 END
               WHEN 'taxonomy_valid_from_completeness' THEN CASE WHEN coalesce(s.valid_from IS NOT NULL, false) THEN 1 ELSE 0 END
               WHEN 'taxonomy_valid_to_completeness' THEN CASE WHEN coalesce(s.valid_to IS NOT NULL, false) THEN 1 ELSE 0 END
               WHEN 'taxonomy_segment_status_completeness' THEN CASE WHEN coalesce(s.segment_status IS NOT NULL, false) THEN 1 ELSE 0 END
               WHEN 'taxonomy_subcommodity_code_completeness' THEN CASE WHEN coalesce(s.subcommodity_code IS NOT NULL, false) THEN 1 ELSE 0 END
               WHEN 'taxonomy_subcommodity_name_completeness' THEN CASE WHEN coalesce(s.subcommodity_name IS NOT NULL, false) THEN 1 ELSE 0 END
               WHEN 'taxonomy_commodity_ref_completeness' THEN CASE WHEN coalesce(s.commodity_ref IS NOT NULL, false) THEN 1 ELSE 0 END
               WHEN 'taxonomy_subcommodity_status_completeness' THEN CASE WHEN coalesce(s.subcommodity_status IS NOT NULL, false) THEN 1 ELSE 0 END
               WHEN 'taxonomy_commodity_code_completeness' THEN CASE WHEN coalesce(s.commodity_code IS NOT NULL, false) THEN 1 ELSE 0 END
               WHEN 'taxonomy_commodity_name_completeness' THEN CASE WHEN coalesce(s.commodity_name IS NOT NULL, false) THEN 1 ELSE 0 END
               WHEN 'taxonomy_portfolio_code_completeness' THEN CASE WHEN coalesce(s.portfolio_code IS NOT NULL, false) THEN 1 ELSE 0 END
               WHEN 'taxonomy_portfolio_name_completeness' THEN CASE WHEN coalesce(s.portfolio_name IS NOT NULL, false) THEN 1 ELSE 0 END
               WHEN 'taxonomy_system_code_conformity' THEN CASE WHEN coalesce(length(s.system_segment_code) = 6, false) THEN 1 ELSE 0 END
           END AS verdict
    FROM tax s CROSS JOIN controls c)
SELECT CAST(NULL AS VARCHAR) AS plant_code, control_name, count(verdict) AS controlled_lines,
       count(*) FILTER (WHERE verdict = 1) AS ok_lines, count(*) FILTER (WHERE verdict = 0) AS ko_lines
FROM v GROUP BY control_name
