SELECT cluster, count(DISTINCT id) AS n_products FROM assignment_history GROUP BY cluster
