SELECT 'checks' AS "table", 'peer' AS "column", CAST(c.peer AS VARCHAR) AS value, count(*) AS rows FROM checks AS c WHERE c.peer IS NOT NULL AND NOT EXISTS (SELECT 1 FROM peers AS p WHERE p.nickname = c.peer) GROUP BY c.peer
UNION ALL
SELECT 'checks' AS "table", 'task' AS "column", CAST(c.task AS VARCHAR) AS value, count(*) AS rows FROM checks AS c WHERE c.task IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tasks AS p WHERE p.title = c.task) GROUP BY c.task
UNION ALL
SELECT 'reviews' AS "table", 'check_id' AS "column", CAST(c.check_id AS VARCHAR) AS value, count(*) AS rows FROM reviews AS c WHERE c.check_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM checks AS p WHERE p.id = c.check_id) GROUP BY c.check_id
UNION ALL
SELECT 'reviews' AS "table", 'checking_peer' AS "column", CAST(c.checking_peer AS VARCHAR) AS value, count(*) AS rows FROM reviews AS c WHERE c.checking_peer IS NOT NULL AND NOT EXISTS (SELECT 1 FROM peers AS p WHERE p.nickname = c.checking_peer) GROUP BY c.checking_peer
UNION ALL
SELECT 'autotests' AS "table", 'check_id' AS "column", CAST(c.check_id AS VARCHAR) AS value, count(*) AS rows FROM autotests AS c WHERE c.check_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM checks AS p WHERE p.id = c.check_id) GROUP BY c.check_id
UNION ALL
SELECT 'ledger' AS "table", 'checking_peer' AS "column", CAST(c.checking_peer AS VARCHAR) AS value, count(*) AS rows FROM ledger AS c WHERE c.checking_peer IS NOT NULL AND NOT EXISTS (SELECT 1 FROM peers AS p WHERE p.nickname = c.checking_peer) GROUP BY c.checking_peer
UNION ALL
SELECT 'ledger' AS "table", 'checked_peer' AS "column", CAST(c.checked_peer AS VARCHAR) AS value, count(*) AS rows FROM ledger AS c WHERE c.checked_peer IS NOT NULL AND NOT EXISTS (SELECT 1 FROM peers AS p WHERE p.nickname = c.checked_peer) GROUP BY c.checked_peer
UNION ALL
SELECT 'friends' AS "table", 'peer1' AS "column", CAST(c.peer1 AS VARCHAR) AS value, count(*) AS rows FROM friends AS c WHERE c.peer1 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM peers AS p WHERE p.nickname = c.peer1) GROUP BY c.peer1
UNION ALL
SELECT 'friends' AS "table", 'peer2' AS "column", CAST(c.peer2 AS VARCHAR) AS value, count(*) AS rows FROM friends AS c WHERE c.peer2 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM peers AS p WHERE p.nickname = c.peer2) GROUP BY c.peer2
UNION ALL
SELECT 'recommendations' AS "table", 'peer' AS "column", CAST(c.peer AS VARCHAR) AS value, count(*) AS rows FROM recommendations AS c WHERE c.peer IS NOT NULL AND NOT EXISTS (SELECT 1 FROM peers AS p WHERE p.nickname = c.peer) GROUP BY c.peer
UNION ALL
SELECT 'recommendations' AS "table", 'recommended_peer' AS "column", CAST(c.recommended_peer AS VARCHAR) AS value, count(*) AS rows FROM recommendations AS c WHERE c.recommended_peer IS NOT NULL AND NOT EXISTS (SELECT 1 FROM peers AS p WHERE p.nickname = c.recommended_peer) GROUP BY c.recommended_peer
UNION ALL
SELECT 'xp' AS "table", 'check_id' AS "column", CAST(c.check_id AS VARCHAR) AS value, count(*) AS rows FROM xp AS c WHERE c.check_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM checks AS p WHERE p.id = c.check_id) GROUP BY c.check_id
UNION ALL
SELECT 'gate_events' AS "table", 'peer' AS "column", CAST(c.peer AS VARCHAR) AS value, count(*) AS rows FROM gate_events AS c WHERE c.peer IS NOT NULL AND NOT EXISTS (SELECT 1 FROM peers AS p WHERE p.nickname = c.peer) GROUP BY c.peer
