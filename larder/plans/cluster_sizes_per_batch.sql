SELECT processed_at, cluster, count(*) AS cnt FROM assignment_history GROUP BY processed_at, cluster
