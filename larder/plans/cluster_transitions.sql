WITH l AS (SELECT id, processed_at, cluster, lag(cluster) OVER w AS prev_cluster, lag(processed_at) OVER w AS prev_at FROM assignment_history WINDOW w AS (PARTITION BY id ORDER BY processed_at)) SELECT prev_cluster AS from_cluster, cluster AS to_cluster, count(*) AS cnt FROM l WHERE prev_at IS NOT NULL GROUP BY 1, 2
