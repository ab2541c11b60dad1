WITH r AS (SELECT *, CASE WHEN location = 'data/out/kmeans_model_fast' THEN 2 WHEN location = 'data/out/kmeans_model' THEN 3 WHEN is_directory AND regexp_full_match(location, 'artifacts/kmeans/model_k[^/]*') THEN 4 END AS rk FROM model_registry) SELECT model_name, location, model_kind FROM r WHERE rk IS NOT NULL ORDER BY rk, location DESC LIMIT 1
