SELECT id, list_filter([CASE WHEN energy_100g IS NOT NULL AND NOT (energy_100g >= 0 AND energy_100g <= 4000) THEN 'energy_100g' END, CASE WHEN proteins_100g IS NOT NULL AND NOT (proteins_100g >= 0 AND proteins_100g <= 100) THEN 'proteins_100g' END, CASE WHEN fat_100g IS NOT NULL AND NOT (fat_100g >= 0 AND fat_100g <= 100) THEN 'fat_100g' END, CASE WHEN carbohydrates_100g IS NOT NULL AND NOT (carbohydrates_100g >= 0 AND carbohydrates_100g <= 100) THEN 'carbohydrates_100g' END, CASE WHEN sugars_100g IS NOT NULL AND NOT (sugars_100g >= 0 AND sugars_100g <= 100) THEN 'sugars_100g' END, CASE WHEN fiber_100g IS NOT NULL AND NOT (fiber_100g >= 0 AND fiber_100g <= 100) THEN 'fiber_100g' END, CASE WHEN salt_100g IS NOT NULL AND NOT (salt_100g >= 0 AND salt_100g <= 100) THEN 'salt_100g' END], lambda x: x IS NOT NULL) AS failed FROM (SELECT id, energy_100g, CAST(NULL AS DOUBLE) AS proteins_100g, fat_100g, CAST(NULL AS DOUBLE) AS carbohydrates_100g, sugars_100g, CAST(NULL AS DOUBLE) AS fiber_100g, CAST(NULL AS DOUBLE) AS salt_100g FROM raw_products) WHERE NOT ((energy_100g IS NULL OR (energy_100g >= 0 AND energy_100g <= 4000)) AND (proteins_100g IS NULL OR (proteins_100g >= 0 AND proteins_100g <= 100)) AND (fat_100g IS NULL OR (fat_100g >= 0 AND fat_100g <= 100)) AND (carbohydrates_100g IS NULL OR (carbohydrates_100g >= 0 AND carbohydrates_100g <= 100)) AND (sugars_100g IS NULL OR (sugars_100g >= 0 AND sugars_100g <= 100)) AND (fiber_100g IS NULL OR (fiber_100g >= 0 AND fiber_100g <= 100)) AND (salt_100g IS NULL OR (salt_100g >= 0 AND salt_100g <= 100)))
