SELECT count(*) AS n_rows, count_if(id IS NULL OR cluster IS NULL OR processed_at IS NULL) AS n_null, (SELECT coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM assignment_history WHERE id IS NOT NULL AND processed_at IS NOT NULL GROUP BY id, processed_at)) AS n_repeated_keys, count_if(processed_at IS NOT NULL AND epoch_us(processed_at) % 1000000 <> 0) AS n_fractional FROM assignment_history
