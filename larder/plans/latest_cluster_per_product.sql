SELECT id, arg_max(cluster, processed_at) AS cluster, max(processed_at) AS processed_at FROM assignment_history GROUP BY id
