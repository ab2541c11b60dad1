SELECT id, count(*) AS n_rows, max(processed_at) AS last_at FROM assignment_history WHERE id NOT IN (SELECT id FROM raw_products WHERE id IS NOT NULL) GROUP BY id
