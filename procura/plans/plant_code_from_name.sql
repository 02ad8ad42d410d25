-- Plant code taken from the last four characters of the plant name.
WITH c AS (SELECT plant_code, plant_name,
                  CASE WHEN right(plant_name, 4) = 'INED' THEN '' ELSE right(plant_name, 4) END AS name_code
           FROM plant)
SELECT plant_code, plant_name, name_code,
       CASE WHEN plant_code IS NOT NULL AND name_code IS NOT NULL THEN name_code = plant_code END AS matches
FROM c
