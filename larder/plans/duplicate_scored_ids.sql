SELECT id, count(*) AS n, count(DISTINCT prediction) AS n_clusters FROM scored_products WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
