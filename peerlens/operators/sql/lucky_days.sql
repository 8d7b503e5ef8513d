WITH chk AS (
  SELECT DISTINCT c.id, c.date, t.max_xp FROM checks AS c JOIN tasks AS t ON t.title = c.task),
ev AS (
  SELECT DISTINCT check_id, time_s, state, 1 AS src FROM reviews WHERE state IN ('Start', 'Success', 'Failure')
  UNION
  SELECT DISTINCT check_id, time_s, state, 0 AS src FROM autotests WHERE state IN ('Start', 'Success', 'Failure')),
ranked AS (
  SELECT ev.check_id, ev.time_s, ev.state, chk.date, chk.max_xp,
         row_number() OVER (PARTITION BY ev.check_id
                            ORDER BY src, CASE state WHEN 'Failure' THEN 0 WHEN 'Success' THEN 1 ELSE 2 END,
                                     time_s NULLS LAST) AS rk
  FROM ev JOIN chk ON chk.id = ev.check_id),
outcome AS (
  SELECT r.date, r.check_id, x.id AS xp_id, r.time_s, r.state,
         CASE WHEN x.xp_amount IS NULL OR r.max_xp IS NULL OR r.max_xp = 0 THEN 0
              WHEN x.xp_amount < 0 THEN -((200 * (-x.xp_amount) + r.max_xp) // (2 * r.max_xp))
              ELSE (200 * x.xp_amount + r.max_xp) // (2 * r.max_xp) END AS share
  FROM ranked AS r LEFT JOIN xp AS x ON x.check_id = r.check_id
  WHERE r.rk = 1),
valued AS (SELECT *, CASE WHEN share >= 80 THEN state ELSE 'Failure' END AS value FROM outcome),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY time_s NULLS LAST, check_id, xp_id NULLS LAST) AS rn
  FROM valued)
SELECT date FROM numbered WHERE rn <= 2
GROUP BY date HAVING count(*) = 2 AND min(value) = max(value) AND min(value) <> 'Failure'
