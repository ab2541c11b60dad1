SELECT cluster, count(*) AS cnt FROM assignment_history WHERE processed_at = (SELECT max(processed_at) FROM assignment_history) GROUP BY cluster ORDER BY cluster
