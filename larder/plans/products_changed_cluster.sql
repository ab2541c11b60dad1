WITH l AS (SELECT id, processed_at, cluster, lag(cluster) OVER w AS prev_cluster, lag(processed_at) OVER w AS prev_at FROM assignment_history WINDOW w AS (PARTITION BY id ORDER BY processed_at)) SELECT id, count(*) AS n_publishes, count_if(prev_at IS NOT NULL AND cluster IS DISTINCT FROM prev_cluster) AS n_changes, arg_max(cluster, processed_at) AS last_cluster FROM l GROUP BY id HAVING n_changes > 0
