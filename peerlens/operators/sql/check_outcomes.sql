WITH c AS (SELECT DISTINCT * FROM checks),
s AS (SELECT DISTINCT ON (check_id) check_id, checking_peer, time_s FROM reviews WHERE state = 'Start' ORDER BY check_id, id DESC),
r AS (
  SELECT check_id, max(CASE state WHEN 'Start' THEN 1 WHEN 'Success' THEN 2 WHEN 'Failure' THEN 3 END) AS last,
    count(*) FILTER (state = 'Success') > 0 AS ok
  FROM reviews GROUP BY check_id
),
a AS (
  SELECT check_id, max(CASE state WHEN 'Start' THEN 1 WHEN 'Success' THEN 2 WHEN 'Failure' THEN 3 END) AS last,
    count(*) FILTER (state = 'Success') > 0 OR count(*) FILTER (state <> 'Start') = 0 AS ok
  FROM autotests GROUP BY check_id
),
x AS (SELECT check_id, max(xp_amount) AS xp_amount FROM xp GROUP BY check_id)
SELECT c.id, c.peer, c.task, c.date, s.checking_peer, s.time_s AS start_time_s,
  (['Start', 'Success', 'Failure'])[r.last] AS review_state, (['Start', 'Success', 'Failure'])[a.last] AS autotest_state,
  coalesce(r.ok, false) AND coalesce(a.ok, true) AS award_eligible, x.xp_amount
FROM c LEFT JOIN s ON s.check_id = c.id LEFT JOIN r ON r.check_id = c.id LEFT JOIN a ON a.check_id = c.id LEFT JOIN x ON x.check_id = c.id
