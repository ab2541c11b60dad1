WITH c AS (SELECT DISTINCT model_name, cluster, center FROM kmeans_centres) SELECT a.model_name, a.cluster AS cluster_a, b.cluster AS cluster_b, sqrt(list_sum(list_transform(list_zip(a.center, b.center), lambda z: (z[1] - z[2]) * (z[1] - z[2])))) AS distance FROM c a JOIN c b ON a.model_name = b.model_name AND a.cluster < b.cluster
