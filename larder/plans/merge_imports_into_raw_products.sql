WITH typed AS (SELECT upload_id, uploaded_at, name, CASE WHEN regexp_full_match(regexp_replace(id, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(regexp_extract(regexp_replace(id, '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || CASE WHEN regexp_extract(regexp_replace(id, '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1) = '' THEN '0' ELSE regexp_extract(regexp_replace(id, '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1) END AS BIGINT) END AS id, CASE WHEN regexp_full_match(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(energy_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END AS energy_100g, CASE WHEN regexp_full_match(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(proteins_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END AS proteins_100g, CASE WHEN regexp_full_match(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fat_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END AS fat_100g, CASE WHEN regexp_full_match(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(carbohydrates_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END AS carbohydrates_100g, CASE WHEN regexp_full_match(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(sugars_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END AS sugars_100g, CASE WHEN regexp_full_match(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(fiber_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END AS fiber_100g, CASE WHEN regexp_full_match(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '\+?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(replace(salt_100g, ',', '.'), '^\s+|\s+$', '', 'g')), '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END AS salt_100g FROM product_imports), latest AS (SELECT * FROM typed WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY uploaded_at DESC, upload_id DESC) = 1) SELECT coalesce(l.id, r.id) AS id, CASE WHEN l.id IS NOT NULL THEN substring(l.name, 1, 255) ELSE r.name END AS name, CASE WHEN l.id IS NOT NULL THEN l.energy_100g ELSE r.energy_100g END AS energy_100g, CASE WHEN l.id IS NOT NULL THEN l.fat_100g ELSE r.fat_100g END AS fat_100g, CASE WHEN l.id IS NOT NULL THEN l.sugars_100g ELSE r.sugars_100g END AS sugars_100g FROM raw_products r FULL OUTER JOIN latest l ON r.id = l.id
