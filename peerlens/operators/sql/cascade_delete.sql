WITH dp AS (SELECT nickname FROM peers WHERE nickname LIKE '%7'),
dt AS (SELECT title FROM tasks WHERE title = 'C1_calc'),
gone_checks AS (
  SELECT DISTINCT id FROM checks
  WHERE coalesce(peer IN (SELECT nickname FROM dp), false) OR coalesce(task IN (SELECT title FROM dt), false)),
flags AS (
  SELECT 'peers' AS "table", coalesce(nickname IN (SELECT nickname FROM dp), false) AS gone FROM peers
  UNION ALL
  SELECT 'tasks' AS "table", coalesce(title IN (SELECT title FROM dt), false) AS gone FROM tasks
  UNION ALL
  SELECT 'checks' AS "table", coalesce(id IN (SELECT id FROM gone_checks), false) AS gone FROM checks
  UNION ALL
  SELECT 'reviews' AS "table", coalesce(checking_peer IN (SELECT nickname FROM dp) OR check_id IN (SELECT id FROM gone_checks), false) AS gone FROM reviews
  UNION ALL
  SELECT 'autotests' AS "table", coalesce(check_id IN (SELECT id FROM gone_checks), false) AS gone FROM autotests
  UNION ALL
  SELECT 'ledger' AS "table", coalesce(checking_peer IN (SELECT nickname FROM dp) OR checked_peer IN (SELECT nickname FROM dp), false) AS gone FROM ledger
  UNION ALL
  SELECT 'friends' AS "table", coalesce(peer1 IN (SELECT nickname FROM dp) OR peer2 IN (SELECT nickname FROM dp), false) AS gone FROM friends
  UNION ALL
  SELECT 'recommendations' AS "table", coalesce(peer IN (SELECT nickname FROM dp) OR recommended_peer IN (SELECT nickname FROM dp), false) AS gone FROM recommendations
  UNION ALL
  SELECT 'xp' AS "table", coalesce(check_id IN (SELECT id FROM gone_checks), false) AS gone FROM xp
  UNION ALL
  SELECT 'gate_events' AS "table", coalesce(peer IN (SELECT nickname FROM dp), false) AS gone FROM gate_events
)
SELECT "table", count(*) FILTER (WHERE gone) AS rows_removed, count(*) FILTER (WHERE NOT gone) AS rows_left
FROM flags GROUP BY "table"
