WITH prepared AS (SELECT * FROM (SELECT id, energy_100g, CAST(NULL AS DOUBLE) AS proteins_100g, fat_100g, CAST(NULL AS DOUBLE) AS carbohydrates_100g, sugars_100g, CAST(NULL AS DOUBLE) AS fiber_100g, CAST(NULL AS DOUBLE) AS salt_100g FROM raw_products) WHERE (energy_100g IS NULL OR (energy_100g >= 0 AND energy_100g <= 4000)) AND (proteins_100g IS NULL OR (proteins_100g >= 0 AND proteins_100g <= 100)) AND (fat_100g IS NULL OR (fat_100g >= 0 AND fat_100g <= 100)) AND (carbohydrates_100g IS NULL OR (carbohydrates_100g >= 0 AND carbohydrates_100g <= 100)) AND (sugars_100g IS NULL OR (sugars_100g >= 0 AND sugars_100g <= 100)) AND (fiber_100g IS NULL OR (fiber_100g >= 0 AND fiber_100g <= 100)) AND (salt_100g IS NULL OR (salt_100g >= 0 AND salt_100g <= 100)))
SELECT 'energy_100g' AS feature, count(*) AS n_rows, count_if(energy_100g IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN count_if(energy_100g IS NULL) / count(*) END AS null_share FROM prepared
UNION ALL
SELECT 'proteins_100g' AS feature, count(*) AS n_rows, count_if(proteins_100g IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN count_if(proteins_100g IS NULL) / count(*) END AS null_share FROM prepared
UNION ALL
SELECT 'fat_100g' AS feature, count(*) AS n_rows, count_if(fat_100g IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN count_if(fat_100g IS NULL) / count(*) END AS null_share FROM prepared
UNION ALL
SELECT 'carbohydrates_100g' AS feature, count(*) AS n_rows, count_if(carbohydrates_100g IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN count_if(carbohydrates_100g IS NULL) / count(*) END AS null_share FROM prepared
UNION ALL
SELECT 'sugars_100g' AS feature, count(*) AS n_rows, count_if(sugars_100g IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN count_if(sugars_100g IS NULL) / count(*) END AS null_share FROM prepared
UNION ALL
SELECT 'fiber_100g' AS feature, count(*) AS n_rows, count_if(fiber_100g IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN count_if(fiber_100g IS NULL) / count(*) END AS null_share FROM prepared
UNION ALL
SELECT 'salt_100g' AS feature, count(*) AS n_rows, count_if(salt_100g IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN count_if(salt_100g IS NULL) / count(*) END AS null_share FROM prepared
