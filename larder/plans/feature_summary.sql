WITH prepared AS (SELECT * FROM (SELECT id, energy_100g, CAST(NULL AS DOUBLE) AS proteins_100g, fat_100g, CAST(NULL AS DOUBLE) AS carbohydrates_100g, sugars_100g, CAST(NULL AS DOUBLE) AS fiber_100g, CAST(NULL AS DOUBLE) AS salt_100g FROM raw_products) WHERE (energy_100g IS NULL OR (energy_100g >= 0 AND energy_100g <= 4000)) AND (proteins_100g IS NULL OR (proteins_100g >= 0 AND proteins_100g <= 100)) AND (fat_100g IS NULL OR (fat_100g >= 0 AND fat_100g <= 100)) AND (carbohydrates_100g IS NULL OR (carbohydrates_100g >= 0 AND carbohydrates_100g <= 100)) AND (sugars_100g IS NULL OR (sugars_100g >= 0 AND sugars_100g <= 100)) AND (fiber_100g IS NULL OR (fiber_100g >= 0 AND fiber_100g <= 100)) AND (salt_100g IS NULL OR (salt_100g >= 0 AND salt_100g <= 100)))
SELECT 'energy_100g' AS feature, count(energy_100g) AS n, min(energy_100g) AS min, max(energy_100g) AS max, avg(energy_100g) AS mean, stddev_samp(energy_100g) AS stddev FROM prepared
UNION ALL
SELECT 'proteins_100g' AS feature, count(proteins_100g) AS n, min(proteins_100g) AS min, max(proteins_100g) AS max, avg(proteins_100g) AS mean, stddev_samp(proteins_100g) AS stddev FROM prepared
UNION ALL
SELECT 'fat_100g' AS feature, count(fat_100g) AS n, min(fat_100g) AS min, max(fat_100g) AS max, avg(fat_100g) AS mean, stddev_samp(fat_100g) AS stddev FROM prepared
UNION ALL
SELECT 'carbohydrates_100g' AS feature, count(carbohydrates_100g) AS n, min(carbohydrates_100g) AS min, max(carbohydrates_100g) AS max, avg(carbohydrates_100g) AS mean, stddev_samp(carbohydrates_100g) AS stddev FROM prepared
UNION ALL
SELECT 'sugars_100g' AS feature, count(sugars_100g) AS n, min(sugars_100g) AS min, max(sugars_100g) AS max, avg(sugars_100g) AS mean, stddev_samp(sugars_100g) AS stddev FROM prepared
UNION ALL
SELECT 'fiber_100g' AS feature, count(fiber_100g) AS n, min(fiber_100g) AS min, max(fiber_100g) AS max, avg(fiber_100g) AS mean, stddev_samp(fiber_100g) AS stddev FROM prepared
UNION ALL
SELECT 'salt_100g' AS feature, count(salt_100g) AS n, min(salt_100g) AS min, max(salt_100g) AS max, avg(salt_100g) AS mean, stddev_samp(salt_100g) AS stddev FROM prepared
