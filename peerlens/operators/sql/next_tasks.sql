WITH passed AS (SELECT DISTINCT c.peer, c.task FROM checks c JOIN xp x ON x.check_id = c.id)
SELECT DISTINCT p.nickname AS peer, t.title AS task
FROM peers p CROSS JOIN tasks t
WHERE (t.parent_task IS NULL OR (p.nickname, t.parent_task) IN (SELECT (peer, task) FROM passed WHERE peer IS NOT NULL AND task IS NOT NULL))
  AND (p.nickname, t.title) NOT IN (SELECT (peer, task) FROM passed WHERE peer IS NOT NULL AND task IS NOT NULL)
