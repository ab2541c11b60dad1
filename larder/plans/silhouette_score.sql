WITH prepared AS (SELECT * FROM (SELECT id, energy_100g, CAST(NULL AS DOUBLE) AS proteins_100g, fat_100g, CAST(NULL AS DOUBLE) AS carbohydrates_100g, sugars_100g, CAST(NULL AS DOUBLE) AS fiber_100g, CAST(NULL AS DOUBLE) AS salt_100g FROM raw_products) WHERE (energy_100g IS NULL OR (energy_100g >= 0 AND energy_100g <= 4000)) AND (proteins_100g IS NULL OR (proteins_100g >= 0 AND proteins_100g <= 100)) AND (fat_100g IS NULL OR (fat_100g >= 0 AND fat_100g <= 100)) AND (carbohydrates_100g IS NULL OR (carbohydrates_100g >= 0 AND carbohydrates_100g <= 100)) AND (sugars_100g IS NULL OR (sugars_100g >= 0 AND sugars_100g <= 100)) AND (fiber_100g IS NULL OR (fiber_100g >= 0 AND fiber_100g <= 100)) AND (salt_100g IS NULL OR (salt_100g >= 0 AND salt_100g <= 100))), vectors AS (SELECT id, [coalesce(energy_100g, m.fill_values[1]) / m.scale[1], coalesce(proteins_100g, m.fill_values[2]) / m.scale[2], coalesce(fat_100g, m.fill_values[3]) / m.scale[3], coalesce(carbohydrates_100g, m.fill_values[4]) / m.scale[4], coalesce(sugars_100g, m.fill_values[5]) / m.scale[5], coalesce(fiber_100g, m.fill_values[6]) / m.scale[6], coalesce(salt_100g, m.fill_values[7]) / m.scale[7]] AS x FROM prepared CROSS JOIN (SELECT * FROM model_registry WHERE model_name = 'kmeans_model') m), d AS (SELECT v.id, c.cluster, list_sum(list_transform(list_zip(v.x, c.center), lambda z: (z[1] - z[2]) * (z[1] - z[2]))) AS sq FROM vectors v CROSS JOIN (SELECT DISTINCT cluster, center FROM kmeans_centres WHERE model_name = 'kmeans_model') c), r AS (SELECT id, cluster, sq, row_number() OVER (PARTITION BY id ORDER BY sq, cluster) AS rk FROM d), own AS (SELECT r.id, r.cluster, v.x FROM r JOIN vectors v USING (id) WHERE rk = 1), sizes AS (SELECT cluster, count(*) AS n FROM own GROUP BY cluster), pair AS (SELECT a.id, a.cluster AS ca, b.cluster AS cb, avg(list_sum(list_transform(list_zip(a.x, b.x), lambda z: (z[1] - z[2]) * (z[1] - z[2])))) AS md, count(*) AS cnt FROM own a JOIN own b ON a.id <> b.id GROUP BY a.id, a.cluster, b.cluster), ab AS (SELECT o.id, o.cluster, s.n, (SELECT p.md FROM pair p WHERE p.id = o.id AND p.cb = o.cluster) AS a, (SELECT min(p.md) FROM pair p WHERE p.id = o.id AND p.cb <> o.cluster) AS b FROM own o JOIN sizes s USING (cluster)), sv AS (SELECT CASE WHEN n <= 1 THEN 0.0 WHEN greatest(a, b) > 0 THEN (b - a) / greatest(a, b) ELSE 0.0 END AS s FROM ab) SELECT CASE WHEN (SELECT count(*) FROM sizes) >= 2 THEN (SELECT avg(s) FROM sv) END AS silhouette, (SELECT count(*) FROM own) AS n_rows, (SELECT count(*) FROM sizes) AS n_clusters
