SELECT v.id, CAST(arg_min(c.cluster, struct_pack(d := list_sum(list_transform(list_zip(v.features, c.center), lambda z: (z[1] - z[2]) * (z[1] - z[2]))), i := c.cluster)) AS INTEGER) AS cluster FROM (SELECT * FROM product_vectors WHERE features IS NOT NULL AND len(features) = 7 AND NOT list_bool_or(list_transform(features, lambda e: e IS NULL)) AND NOT list_bool_or(list_transform(features, lambda e: isnan(e)))) v CROSS JOIN (SELECT DISTINCT cluster, center FROM kmeans_centres WHERE model_name = 'model_k9') c GROUP BY v.id
