WITH prepared AS (SELECT * FROM (SELECT id, energy_100g, CAST(NULL AS DOUBLE) AS proteins_100g, fat_100g, CAST(NULL AS DOUBLE) AS carbohydrates_100g, sugars_100g, CAST(NULL AS DOUBLE) AS fiber_100g, CAST(NULL AS DOUBLE) AS salt_100g FROM raw_products) WHERE (energy_100g IS NULL OR (energy_100g >= 0 AND energy_100g <= 4000)) AND (proteins_100g IS NULL OR (proteins_100g >= 0 AND proteins_100g <= 100)) AND (fat_100g IS NULL OR (fat_100g >= 0 AND fat_100g <= 100)) AND (carbohydrates_100g IS NULL OR (carbohydrates_100g >= 0 AND carbohydrates_100g <= 100)) AND (sugars_100g IS NULL OR (sugars_100g >= 0 AND sugars_100g <= 100)) AND (fiber_100g IS NULL OR (fiber_100g >= 0 AND fiber_100g <= 100)) AND (salt_100g IS NULL OR (salt_100g >= 0 AND salt_100g <= 100))), t AS (SELECT max(processed_at) AS at FROM assignment_history), ran AS (SELECT DISTINCT h.id FROM assignment_history h, t WHERE h.processed_at = t.at), c AS (SELECT count(*) AS n_prepared, count(r.id) AS n_published FROM prepared p LEFT JOIN ran r ON p.id = r.id WHERE p.id IS NOT NULL) SELECT t.at AS processed_at, n_prepared, n_published, CASE WHEN n_prepared > 0 THEN n_published / n_prepared END AS share_published FROM c, t
