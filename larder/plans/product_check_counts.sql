SELECT 'energy_100g' AS feature, count_if(energy_100g IS NULL) AS n_null, 0 AS n_unparseable, count_if(energy_100g IS NOT NULL AND NOT (energy_100g >= 0 AND energy_100g <= 4000)) AS n_out_of_range, count_if(energy_100g >= 0 AND energy_100g <= 4000) AS n_valid FROM raw_products
UNION ALL
SELECT 'proteins_100g' AS feature, count(*) AS n_null, 0 AS n_unparseable, 0 AS n_out_of_range, 0 AS n_valid FROM raw_products
UNION ALL
SELECT 'fat_100g' AS feature, count_if(fat_100g IS NULL) AS n_null, 0 AS n_unparseable, count_if(fat_100g IS NOT NULL AND NOT (fat_100g >= 0 AND fat_100g <= 100)) AS n_out_of_range, count_if(fat_100g >= 0 AND fat_100g <= 100) AS n_valid FROM raw_products
UNION ALL
SELECT 'carbohydrates_100g' AS feature, count(*) AS n_null, 0 AS n_unparseable, 0 AS n_out_of_range, 0 AS n_valid FROM raw_products
UNION ALL
SELECT 'sugars_100g' AS feature, count_if(sugars_100g IS NULL) AS n_null, 0 AS n_unparseable, count_if(sugars_100g IS NOT NULL AND NOT (sugars_100g >= 0 AND sugars_100g <= 100)) AS n_out_of_range, count_if(sugars_100g >= 0 AND sugars_100g <= 100) AS n_valid FROM raw_products
UNION ALL
SELECT 'fiber_100g' AS feature, count(*) AS n_null, 0 AS n_unparseable, 0 AS n_out_of_range, 0 AS n_valid FROM raw_products
UNION ALL
SELECT 'salt_100g' AS feature, count(*) AS n_null, 0 AS n_unparseable, 0 AS n_out_of_range, 0 AS n_valid FROM raw_products
