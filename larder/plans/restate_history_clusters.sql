WITH switch AS (
  SELECT saved_at FROM model_registry WHERE location = 'data/out/kmeans_model'
),
votes AS (
  SELECT id,
    (SELECT cluster FROM assignment_history o WHERE o.id = p.id AND processed_at < saved_at ORDER BY processed_at DESC LIMIT 1) AS old,
    (SELECT cluster FROM assignment_history o WHERE o.id = p.id AND processed_at >= saved_at ORDER BY processed_at LIMIT 1) AS new
  FROM (SELECT DISTINCT id FROM assignment_history) p, switch
),
ranked AS (
  SELECT old, new, row_number() OVER (PARTITION BY old ORDER BY count(*) DESC, new) AS place
  FROM votes WHERE old IS NOT NULL AND new IS NOT NULL GROUP BY old, new
)
SELECT id, processed_at, cluster, CASE WHEN processed_at < saved_at THEN new ELSE cluster END AS current_cluster
FROM assignment_history CROSS JOIN switch LEFT JOIN ranked ON old = cluster AND place = 1
