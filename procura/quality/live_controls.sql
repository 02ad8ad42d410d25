-- Live registry controls per dataset and switched-on business group.
WITH live AS (
    SELECT * FROM control_registry
    WHERE TRY_CAST(regexp_extract(regexp_replace(implementation_status, '^\s+|\s+$', '', 'g'),
                                  '^([0-9]+)\s*-', 1) AS BIGINT) > 3),
u AS (UNPIVOT live ON bg_clm, bg_lgt, bg_sea, bg_ele, bg_int, bg_pwt INTO NAME switch VALUE enabled)
SELECT DISTINCT control_name, dataset, upper(replace(switch, 'bg_', '')) AS business_group, data_domain,
       upper(string_split(control_name, '_')[-1]) AS dimension, issue
FROM u WHERE enabled
