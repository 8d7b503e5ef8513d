WITH pairs AS (
  SELECT r.id AS rid, r.check_id, c.date, r.time_s FROM reviews AS r JOIN checks AS c ON c.id = r.check_id),
top AS (SELECT check_id FROM pairs ORDER BY date DESC NULLS FIRST, time_s DESC NULLS FIRST, rid DESC LIMIT 1),
own AS (SELECT * FROM reviews WHERE check_id = (SELECT check_id FROM top)),
agg AS (
  SELECT max(CASE WHEN state = 'Start' THEN time_s END) AS s,
         max(CASE WHEN state IS NOT NULL AND state <> 'Start' THEN time_s END) AS v
  FROM own),
d AS (SELECT s, v, ((v - s) % 86400 + 86400) % 86400 AS dt FROM agg)
SELECT CASE WHEN s IS NULL OR v IS NULL THEN NULL
            ELSE printf('%02d:%02d:%02d', dt // 3600, (dt % 3600) // 60, dt % 60) END AS delta_time
FROM d
