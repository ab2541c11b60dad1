SELECT CAST(timezone('UTC', scanned_at) AS DATE) AS day, source, count(DISTINCT upload_id) AS n_lines, count(DISTINCT (CASE WHEN regexp_full_match(regexp_replace(id, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(regexp_extract(regexp_replace(id, '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || CASE WHEN regexp_extract(regexp_replace(id, '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1) = '' THEN '0' ELSE regexp_extract(regexp_replace(id, '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1) END AS BIGINT) END)) AS n_products FROM product_imports GROUP BY 1, 2
