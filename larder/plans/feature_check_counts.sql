SELECT 'energy_100g' AS feature, count_if(energy_100g IS NULL) AS n_null, count_if(energy_100g IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) IS NULL) AS n_unparseable, count_if((CASE WHEN regexp_full_match(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) IS NOT NULL AND NOT ((CASE WHEN regexp_full_match(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) >= 0 AND (CASE WHEN regexp_full_match(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) <= 4000)) AS n_out_of_range, count_if((CASE WHEN regexp_full_match(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) >= 0 AND (CASE WHEN regexp_full_match(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) <= 4000) AS n_valid FROM product_imports
UNION ALL
SELECT 'proteins_100g' AS feature, count_if(proteins_100g IS NULL) AS n_null, count_if(proteins_100g IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) IS NULL) AS n_unparseable, count_if((CASE WHEN regexp_full_match(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) IS NOT NULL AND NOT ((CASE WHEN regexp_full_match(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) >= 0 AND (CASE WHEN regexp_full_match(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) <= 100)) AS n_out_of_range, count_if((CASE WHEN regexp_full_match(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) >= 0 AND (CASE WHEN regexp_full_match(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) <= 100) AS n_valid FROM product_imports
UNION ALL
SELECT 'fat_100g' AS feature, count_if(fat_100g IS NULL) AS n_null, count_if(fat_100g IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) IS NULL) AS n_unparseable, count_if((CASE WHEN regexp_full_match(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) IS NOT NULL AND NOT ((CASE WHEN regexp_full_match(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) >= 0 AND (CASE WHEN regexp_full_match(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) <= 100)) AS n_out_of_range, count_if((CASE WHEN regexp_full_match(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) >= 0 AND (CASE WHEN regexp_full_match(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) <= 100) AS n_valid FROM product_imports
UNION ALL
SELECT 'carbohydrates_100g' AS feature, count_if(carbohydrates_100g IS NULL) AS n_null, count_if(carbohydrates_100g IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) IS NULL) AS n_unparseable, count_if((CASE WHEN regexp_full_match(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) IS NOT NULL AND NOT ((CASE WHEN regexp_full_match(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) >= 0 AND (CASE WHEN regexp_full_match(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) <= 100)) AS n_out_of_range, count_if((CASE WHEN regexp_full_match(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) >= 0 AND (CASE WHEN regexp_full_match(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) <= 100) AS n_valid FROM product_imports
UNION ALL
SELECT 'sugars_100g' AS feature, count_if(sugars_100g IS NULL) AS n_null, count_if(sugars_100g IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) IS NULL) AS n_unparseable, count_if((CASE WHEN regexp_full_match(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) IS NOT NULL AND NOT ((CASE WHEN regexp_full_match(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) >= 0 AND (CASE WHEN regexp_full_match(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) <= 100)) AS n_out_of_range, count_if((CASE WHEN regexp_full_match(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) >= 0 AND (CASE WHEN regexp_full_match(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) <= 100) AS n_valid FROM product_imports
UNION ALL
SELECT 'fiber_100g' AS feature, count_if(fiber_100g IS NULL) AS n_null, count_if(fiber_100g IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) IS NULL) AS n_unparseable, count_if((CASE WHEN regexp_full_match(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) IS NOT NULL AND NOT ((CASE WHEN regexp_full_match(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) >= 0 AND (CASE WHEN regexp_full_match(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) <= 100)) AS n_out_of_range, count_if((CASE WHEN regexp_full_match(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) >= 0 AND (CASE WHEN regexp_full_match(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) <= 100) AS n_valid FROM product_imports
UNION ALL
SELECT 'salt_100g' AS feature, count_if(salt_100g IS NULL) AS n_null, count_if(salt_100g IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) IS NULL) AS n_unparseable, count_if((CASE WHEN regexp_full_match(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) IS NOT NULL AND NOT ((CASE WHEN regexp_full_match(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) >= 0 AND (CASE WHEN regexp_full_match(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) <= 100)) AS n_out_of_range, count_if((CASE WHEN regexp_full_match(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) >= 0 AND (CASE WHEN regexp_full_match(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END) <= 100) AS n_valid FROM product_imports
