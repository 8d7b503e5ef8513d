WITH j AS (
  SELECT p.nickname AS peer, c.task, x.xp_amount
  FROM xp AS x JOIN checks AS c ON c.id = x.check_id JOIN peers AS p ON p.nickname = c.peer),
best AS (SELECT peer, task, max(xp_amount) AS m FROM j GROUP BY peer, task)
SELECT peer, CAST(sum(m) AS BIGINT) AS xp FROM best GROUP BY peer ORDER BY xp NULLS LAST
