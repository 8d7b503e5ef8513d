WITH r AS (SELECT DISTINCT check_id FROM reviews WHERE state = 'Success'),
a AS (SELECT check_id, count(*) FILTER (state = 'Success') > 0 OR count(*) FILTER (state <> 'Start') = 0 AS ok FROM autotests GROUP BY check_id),
c AS (SELECT DISTINCT id, task FROM checks),
j AS (
  SELECT w.seq, w.check_id, w.xp_amount,
    CASE WHEN c.id IS NULL THEN 'unknown check'
      WHEN r.check_id IS NULL OR NOT coalesce(a.ok, true) THEN 'check not passed'
      WHEN t.title IS NULL THEN 'unknown task'
      WHEN w.xp_amount IS NULL THEN 'amount is null'
      WHEN t.max_xp IS NULL THEN 'task has no cap'
      WHEN w.xp_amount > t.max_xp THEN 'over the cap'
      WHEN EXISTS (SELECT 1 FROM xp WHERE xp.check_id = w.check_id AND xp.xp_amount = w.xp_amount)
        OR w.seq > min(w.seq) OVER (PARTITION BY w.check_id, w.xp_amount) THEN 'already awarded' END AS reason
  FROM award_commands w LEFT JOIN c ON c.id = w.check_id LEFT JOIN r ON r.check_id = w.check_id
    LEFT JOIN a ON a.check_id = w.check_id LEFT JOIN tasks t ON t.title = c.task
)
SELECT seq, reason IS NULL AS accepted,
  CASE WHEN reason IS NULL THEN (SELECT coalesce(max(id), 0) FROM xp) + count(*) FILTER (reason IS NULL) OVER (ORDER BY seq) END AS xp_id,
  reason
FROM j
