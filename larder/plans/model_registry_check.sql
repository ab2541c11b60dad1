WITH c AS (SELECT DISTINCT ON (model_name, cluster) model_name, cluster, center FROM kmeans_centres), m AS (SELECT model_name, list(DISTINCT cluster) AS clusters, count_if(len(center) <> 7 OR list_bool_or(list_transform(center, lambda x: x IS NULL OR isnan(x)))) AS n_bad FROM c GROUP BY model_name) SELECT r.model_name, r.model_kind, r.k, CAST(coalesce(len(list_filter(m.clusters, lambda x: x >= 0 AND x < r.k)), 0) AS BIGINT) AS n_centres, CAST(coalesce(m.n_bad, 0) AS BIGINT) AS n_bad_centres, coalesce(r.is_directory AND coalesce(len(list_filter(m.clusters, lambda x: x >= 0 AND x < r.k)), 0) = r.k AND coalesce(m.n_bad, 0) = 0 AND (r.model_kind = 'kmeans_model' OR (r.model_kind = 'pipeline_model' AND len(r.fill_values) = 7 AND len(r.scale) = 7 AND NOT list_bool_or(list_transform(r.scale, lambda x: x IS NULL OR x = 0)))), false) AS loadable FROM model_registry r LEFT JOIN m ON r.model_name = m.model_name
