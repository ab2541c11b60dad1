WITH runs AS (SELECT DISTINCT processed_at FROM assignment_history ORDER BY processed_at DESC LIMIT 2), t AS (SELECT max(processed_at) AS latest, CASE WHEN count(*) > 1 THEN min(processed_at) END AS prev FROM runs), c AS (SELECT h.cluster, count_if(h.processed_at = t.latest) AS nl, count_if(h.processed_at = t.prev) AS np FROM assignment_history h, t WHERE h.processed_at IN (t.latest, t.prev) GROUP BY h.cluster) SELECT cluster, nl / sum(nl) OVER () AS share_latest, CASE WHEN (SELECT prev FROM t) IS NOT NULL THEN np / sum(np) OVER () END AS share_previous, nl / sum(nl) OVER () - CASE WHEN (SELECT prev FROM t) IS NOT NULL THEN np / sum(np) OVER () END AS delta FROM c
