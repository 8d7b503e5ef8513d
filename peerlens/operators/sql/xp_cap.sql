WITH x AS (SELECT DISTINCT id, check_id, xp_amount FROM xp),
c AS (SELECT DISTINCT id, task FROM checks)
SELECT x.id, x.check_id, x.xp_amount <= t.max_xp AS within_cap
FROM x LEFT JOIN c ON c.id = x.check_id LEFT JOIN tasks AS t ON t.title = c.task
