WITH prepared AS (SELECT * FROM (SELECT id, energy_100g, CAST(NULL AS DOUBLE) AS proteins_100g, fat_100g, CAST(NULL AS DOUBLE) AS carbohydrates_100g, sugars_100g, CAST(NULL AS DOUBLE) AS fiber_100g, CAST(NULL AS DOUBLE) AS salt_100g FROM raw_products) WHERE (energy_100g IS NULL OR (energy_100g >= 0 AND energy_100g <= 4000)) AND (proteins_100g IS NULL OR (proteins_100g >= 0 AND proteins_100g <= 100)) AND (fat_100g IS NULL OR (fat_100g >= 0 AND fat_100g <= 100)) AND (carbohydrates_100g IS NULL OR (carbohydrates_100g >= 0 AND carbohydrates_100g <= 100)) AND (sugars_100g IS NULL OR (sugars_100g >= 0 AND sugars_100g <= 100)) AND (fiber_100g IS NULL OR (fiber_100g >= 0 AND fiber_100g <= 100)) AND (salt_100g IS NULL OR (salt_100g >= 0 AND salt_100g <= 100))) SELECT h.id, h.cluster, h.processed_at, p.energy_100g, p.proteins_100g, p.fat_100g, p.carbohydrates_100g, p.sugars_100g, p.fiber_100g, p.salt_100g FROM assignment_history h LEFT JOIN prepared p ON h.id = p.id
