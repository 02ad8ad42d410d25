-- Each segment with its sub-commodity, commodity and portfolio.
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
LEFT JOIN port p ON p.code = s.portfolio_ref
