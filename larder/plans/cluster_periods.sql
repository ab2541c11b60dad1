WITH marked AS (
  SELECT *, coalesce(cluster IS DISTINCT FROM lag(cluster) OVER w, true) OR lag(processed_at) OVER w IS NULL AS begins
  FROM assignment_history
  WINDOW w AS (PARTITION BY id ORDER BY processed_at)
),
numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY id ORDER BY processed_at) AS period FROM marked
),
stretches AS (
  SELECT id, cluster, period, min(processed_at) AS valid_from, count(*) AS n_publishes
  FROM numbered GROUP BY id, cluster, period
)
SELECT id, cluster, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to, n_publishes
FROM stretches
