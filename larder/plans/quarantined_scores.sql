WITH s AS (SELECT id, prediction AS cluster FROM scored_products), c AS (SELECT id, count(*) AS n FROM s WHERE id IS NOT NULL GROUP BY id), f AS (SELECT s.id, s.cluster, CASE WHEN s.id IS NULL THEN 'null_id' WHEN c.n > 1 THEN 'repeated_id' WHEN s.cluster IS NULL THEN 'null_cluster' END AS problem FROM s LEFT JOIN c ON s.id = c.id) SELECT id, cluster, problem FROM f WHERE problem IS NOT NULL
