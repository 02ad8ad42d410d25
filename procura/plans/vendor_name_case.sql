-- Upper-cased vendor names and title-cased cities.
WITH r AS (SELECT DISTINCT source, vendor_id, name_1, city FROM vendor)
SELECT source, vendor_id, upper(name_1) AS name_upper,
       array_to_string(list_transform(string_split(city, ' '),
                                      lambda w: upper(w[1]) || lower(w[2:])), ' ') AS city_title
FROM r
