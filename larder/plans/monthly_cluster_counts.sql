SELECT CAST(date_trunc('month', timezone('UTC', processed_at)) AS DATE) AS month, cluster, count(*) AS cnt FROM assignment_history GROUP BY 1, 2
