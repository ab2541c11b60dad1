WITH typed AS (SELECT source, CASE WHEN regexp_full_match(regexp_replace(id, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(regexp_extract(regexp_replace(id, '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || CASE WHEN regexp_extract(regexp_replace(id, '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1) = '' THEN '0' ELSE regexp_extract(regexp_replace(id, '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1) END AS BIGINT) END AS id, CASE WHEN regexp_full_match(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END AS energy_100g, CASE WHEN regexp_full_match(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END AS proteins_100g, CASE WHEN regexp_full_match(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END AS fat_100g, CASE WHEN regexp_full_match(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END AS carbohydrates_100g, CASE WHEN regexp_full_match(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END AS sugars_100g, CASE WHEN regexp_full_match(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END AS fiber_100g, CASE WHEN regexp_full_match(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END AS salt_100g FROM product_imports) SELECT source, count(*) AS n_lines, count_if((energy_100g IS NULL OR (energy_100g >= 0 AND energy_100g <= 4000)) AND (proteins_100g IS NULL OR (proteins_100g >= 0 AND proteins_100g <= 100)) AND (fat_100g IS NULL OR (fat_100g >= 0 AND fat_100g <= 100)) AND (carbohydrates_100g IS NULL OR (carbohydrates_100g >= 0 AND carbohydrates_100g <= 100)) AND (sugars_100g IS NULL OR (sugars_100g >= 0 AND sugars_100g <= 100)) AND (fiber_100g IS NULL OR (fiber_100g >= 0 AND fiber_100g <= 100)) AND (salt_100g IS NULL OR (salt_100g >= 0 AND salt_100g <= 100))) AS n_kept, count_if(NOT ((energy_100g IS NULL OR (energy_100g >= 0 AND energy_100g <= 4000)) AND (proteins_100g IS NULL OR (proteins_100g >= 0 AND proteins_100g <= 100)) AND (fat_100g IS NULL OR (fat_100g >= 0 AND fat_100g <= 100)) AND (carbohydrates_100g IS NULL OR (carbohydrates_100g >= 0 AND carbohydrates_100g <= 100)) AND (sugars_100g IS NULL OR (sugars_100g >= 0 AND sugars_100g <= 100)) AND (fiber_100g IS NULL OR (fiber_100g >= 0 AND fiber_100g <= 100)) AND (salt_100g IS NULL OR (salt_100g >= 0 AND salt_100g <= 100)))) AS n_rejected, count_if(id IS NULL) AS n_bad_key FROM typed GROUP BY source
