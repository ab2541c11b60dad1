WITH prepared AS (SELECT * FROM (SELECT id, energy_100g, CAST(NULL AS DOUBLE) AS proteins_100g, fat_100g, CAST(NULL AS DOUBLE) AS carbohydrates_100g, sugars_100g, CAST(NULL AS DOUBLE) AS fiber_100g, CAST(NULL AS DOUBLE) AS salt_100g FROM raw_products) WHERE (energy_100g IS NULL OR (energy_100g >= 0 AND energy_100g <= 4000)) AND (proteins_100g IS NULL OR (proteins_100g >= 0 AND proteins_100g <= 100)) AND (fat_100g IS NULL OR (fat_100g >= 0 AND fat_100g <= 100)) AND (carbohydrates_100g IS NULL OR (carbohydrates_100g >= 0 AND carbohydrates_100g <= 100)) AND (sugars_100g IS NULL OR (sugars_100g >= 0 AND sugars_100g <= 100)) AND (fiber_100g IS NULL OR (fiber_100g >= 0 AND fiber_100g <= 100)) AND (salt_100g IS NULL OR (salt_100g >= 0 AND salt_100g <= 100))), m AS (SELECT fill_values FROM model_registry WHERE model_name = 'kmeans_model')
SELECT 'energy_100g' AS feature, 0 AS position, stddev_samp(coalesce(energy_100g, m.fill_values[1])) AS scale FROM prepared CROSS JOIN m
UNION ALL
SELECT 'proteins_100g' AS feature, 1 AS position, stddev_samp(coalesce(proteins_100g, m.fill_values[2])) AS scale FROM prepared CROSS JOIN m
UNION ALL
SELECT 'fat_100g' AS feature, 2 AS position, stddev_samp(coalesce(fat_100g, m.fill_values[3])) AS scale FROM prepared CROSS JOIN m
UNION ALL
SELECT 'carbohydrates_100g' AS feature, 3 AS position, stddev_samp(coalesce(carbohydrates_100g, m.fill_values[4])) AS scale FROM prepared CROSS JOIN m
UNION ALL
SELECT 'sugars_100g' AS feature, 4 AS position, stddev_samp(coalesce(sugars_100g, m.fill_values[5])) AS scale FROM prepared CROSS JOIN m
UNION ALL
SELECT 'fiber_100g' AS feature, 5 AS position, stddev_samp(coalesce(fiber_100g, m.fill_values[6])) AS scale FROM prepared CROSS JOIN m
UNION ALL
SELECT 'salt_100g' AS feature, 6 AS position, stddev_samp(coalesce(salt_100g, m.fill_values[7])) AS scale FROM prepared CROSS JOIN m
