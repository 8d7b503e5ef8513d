WITH dated AS (SELECT DISTINCT id, peer, date FROM checks WHERE date IS NOT NULL),
ordered AS (
  SELECT peer, date, time_s, state,
         lead(state) OVER w AS next_state, lead(time_s) OVER w AS next_time
  FROM (SELECT DISTINCT * FROM gate_events WHERE date IS NOT NULL AND time_s IS NOT NULL AND state IN (1, 2))
  WINDOW w AS (PARTITION BY peer, date ORDER BY time_s, id)
),
facts AS (
  SELECT peer, date, 1 AS checks, 0 AS xp, 0 AS reviews_given, 0 AS campus_s FROM dated
  UNION ALL
  SELECT d.peer, d.date, 0, a.xp_amount, 0, 0 FROM dated d JOIN (SELECT DISTINCT * FROM xp) a ON a.check_id = d.id
  UNION ALL
  SELECT r.checking_peer, d.date, 0, 0, 1, 0
  FROM dated d JOIN (SELECT DISTINCT * FROM reviews WHERE state = 'Start') r ON r.check_id = d.id
  UNION ALL
  SELECT peer, date, 0, 0, 0, next_time - time_s FROM ordered WHERE state = 1 AND next_state = 2
),
months AS (
  SELECT peer, CAST(date_trunc('month', date) AS DATE) AS month,
         CAST(sum(checks) AS BIGINT) AS checks, CAST(coalesce(sum(xp), 0) AS BIGINT) AS xp,
         CAST(sum(reviews_given) AS BIGINT) AS reviews_given, CAST(sum(campus_s) AS BIGINT) AS campus_s
  FROM facts WHERE peer IN (SELECT nickname FROM peers)
  GROUP BY ALL
)
SELECT *, CAST(sum(xp) OVER (PARTITION BY peer ORDER BY month) AS BIGINT) AS xp_so_far
FROM months WHERE checks > 0 OR reviews_given > 0 OR campus_s > 0
