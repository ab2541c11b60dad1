WITH lines AS (SELECT DISTINCT upload_id, source, (epoch_us(uploaded_at) - epoch_us(scanned_at)) / 3600000000.0 AS delay FROM product_imports) SELECT source, count(DISTINCT upload_id) AS n_lines, count_if(delay > 24) AS n_late, max(delay) AS max_delay_hours FROM lines GROUP BY source
