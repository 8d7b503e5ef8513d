SELECT 'peers' AS "table", count(*) AS rows_written FROM peers
UNION ALL SELECT 'tasks', count(*) FROM tasks
UNION ALL SELECT 'checks', count(*) FROM checks
UNION ALL SELECT 'reviews', count(*) FROM reviews
UNION ALL SELECT 'autotests', count(*) FROM autotests
UNION ALL SELECT 'ledger', count(*) FROM ledger
UNION ALL SELECT 'friends', count(*) FROM friends
UNION ALL SELECT 'recommendations', count(*) FROM recommendations
UNION ALL SELECT 'xp', count(*) FROM xp
UNION ALL SELECT 'gate_events', count(*) FROM gate_events
