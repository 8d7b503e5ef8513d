SELECT p.nickname AS peer, t.title AS task, x.xp_amount AS xp
FROM xp AS x
JOIN checks AS c ON c.id = x.check_id
JOIN peers AS p ON p.nickname = c.peer
JOIN tasks AS t ON t.title = c.task
ORDER BY peer, task
