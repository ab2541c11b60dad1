SELECT cluster, count(*) AS cnt FROM assignment_history GROUP BY cluster ORDER BY cluster
