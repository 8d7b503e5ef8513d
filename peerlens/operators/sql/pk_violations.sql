SELECT 'peers' AS "table", CAST(nickname AS VARCHAR) AS key, count(*) AS rows FROM peers GROUP BY nickname HAVING nickname IS NULL OR count(*) > 1
UNION ALL
SELECT 'tasks' AS "table", CAST(title AS VARCHAR) AS key, count(*) AS rows FROM tasks GROUP BY title HAVING title IS NULL OR count(*) > 1
UNION ALL
SELECT 'checks' AS "table", CAST(id AS VARCHAR) AS key, count(*) AS rows FROM checks GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'reviews' AS "table", CAST(id AS VARCHAR) AS key, count(*) AS rows FROM reviews GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'autotests' AS "table", CAST(id AS VARCHAR) AS key, count(*) AS rows FROM autotests GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'ledger' AS "table", CAST(id AS VARCHAR) AS key, count(*) AS rows FROM ledger GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'friends' AS "table", CAST(id AS VARCHAR) AS key, count(*) AS rows FROM friends GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'recommendations' AS "table", CAST(id AS VARCHAR) AS key, count(*) AS rows FROM recommendations GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'xp' AS "table", CAST(id AS VARCHAR) AS key, count(*) AS rows FROM xp GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'gate_events' AS "table", CAST(id AS VARCHAR) AS key, count(*) AS rows FROM gate_events GROUP BY id HAVING id IS NULL OR count(*) > 1
