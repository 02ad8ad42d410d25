-- Validity start accuracy on contract and info-record validity rows.
WITH r AS (
    SELECT 'contract' AS origin_table, source, condition_id, valid_from, valid_to FROM contract_validity
    UNION
    SELECT 'info', source, condition_id, valid_from, valid_to FROM info_validity)
SELECT origin_table, source, condition_id, valid_from, valid_to,
       CAST(coalesce(valid_from > DATE '1990-01-01' AND valid_from < DATE '2100-12-31', false) AS INTEGER) AS valid_from_ok
FROM r
