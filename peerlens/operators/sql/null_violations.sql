SELECT 'checks' AS "table", 'peer' AS "column", count(*) FILTER (WHERE peer IS NULL) AS rows FROM checks
UNION ALL
SELECT 'checks' AS "table", 'task' AS "column", count(*) FILTER (WHERE task IS NULL) AS rows FROM checks
UNION ALL
SELECT 'reviews' AS "table", 'check_id' AS "column", count(*) FILTER (WHERE check_id IS NULL) AS rows FROM reviews
UNION ALL
SELECT 'reviews' AS "table", 'checking_peer' AS "column", count(*) FILTER (WHERE checking_peer IS NULL) AS rows FROM reviews
UNION ALL
SELECT 'autotests' AS "table", 'check_id' AS "column", count(*) FILTER (WHERE check_id IS NULL) AS rows FROM autotests
UNION ALL
SELECT 'ledger' AS "table", 'checking_peer' AS "column", count(*) FILTER (WHERE checking_peer IS NULL) AS rows FROM ledger
UNION ALL
SELECT 'ledger' AS "table", 'checked_peer' AS "column", count(*) FILTER (WHERE checked_peer IS NULL) AS rows FROM ledger
UNION ALL
SELECT 'friends' AS "table", 'peer1' AS "column", count(*) FILTER (WHERE peer1 IS NULL) AS rows FROM friends
UNION ALL
SELECT 'friends' AS "table", 'peer2' AS "column", count(*) FILTER (WHERE peer2 IS NULL) AS rows FROM friends
UNION ALL
SELECT 'recommendations' AS "table", 'peer' AS "column", count(*) FILTER (WHERE peer IS NULL) AS rows FROM recommendations
UNION ALL
SELECT 'recommendations' AS "table", 'recommended_peer' AS "column", count(*) FILTER (WHERE recommended_peer IS NULL) AS rows FROM recommendations
UNION ALL
SELECT 'xp' AS "table", 'check_id' AS "column", count(*) FILTER (WHERE check_id IS NULL) AS rows FROM xp
UNION ALL
SELECT 'xp' AS "table", 'xp_amount' AS "column", count(*) FILTER (WHERE xp_amount IS NULL) AS rows FROM xp
UNION ALL
SELECT 'gate_events' AS "table", 'peer' AS "column", count(*) FILTER (WHERE peer IS NULL) AS rows FROM gate_events
