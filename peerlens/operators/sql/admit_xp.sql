WITH x AS (SELECT DISTINCT id, check_id, xp_amount FROM xp),
c AS (SELECT DISTINCT id, task FROM checks),
j AS (
  SELECT x.id, x.check_id, x.xp_amount, c.id AS found_check, t.title AS found_task, t.max_xp,
    EXISTS (SELECT 1 FROM reviews AS r WHERE r.check_id = x.check_id AND r.state = 'Success')
    AND (NOT EXISTS (SELECT 1 FROM autotests AS a WHERE a.check_id = x.check_id AND a.state IS NOT NULL AND a.state <> 'Start')
         OR EXISTS (SELECT 1 FROM autotests AS a WHERE a.check_id = x.check_id AND a.state = 'Success')) AS eligible
  FROM x LEFT JOIN c ON c.id = x.check_id LEFT JOIN tasks AS t ON t.title = c.task),
r AS (
  SELECT id, check_id, xp_amount,
         CASE WHEN found_check IS NULL THEN 'unknown check'
              WHEN NOT eligible THEN 'check not passed'
              WHEN found_task IS NULL THEN 'unknown task'
              WHEN xp_amount IS NULL THEN 'amount is null'
              WHEN max_xp IS NULL THEN 'task has no cap'
              WHEN xp_amount > max_xp THEN 'over the cap' END AS reason
  FROM j)
SELECT id, check_id, xp_amount, reason IS NULL AS accepted, reason FROM r
