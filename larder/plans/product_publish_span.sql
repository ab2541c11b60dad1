SELECT id, count(*) AS n_publishes, min(processed_at) AS first_at, max(processed_at) AS last_at FROM assignment_history GROUP BY id
