SELECT processed_at, count(*) AS n_rows, count(DISTINCT cluster) AS n_clusters FROM assignment_history GROUP BY processed_at
