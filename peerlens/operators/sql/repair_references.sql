WITH used AS (
  SELECT 'checks' AS "table", 'peer' AS "column", 'peers' AS parent, peer AS value FROM checks
  UNION ALL SELECT 'checks', 'task', 'tasks', task FROM checks
  UNION ALL SELECT 'reviews', 'checking_peer', 'peers', checking_peer FROM reviews
  UNION ALL SELECT 'ledger', 'checking_peer', 'peers', checking_peer FROM ledger
  UNION ALL SELECT 'ledger', 'checked_peer', 'peers', checked_peer FROM ledger
  UNION ALL SELECT 'friends', 'peer1', 'peers', peer1 FROM friends
  UNION ALL SELECT 'friends', 'peer2', 'peers', peer2 FROM friends
  UNION ALL SELECT 'recommendations', 'peer', 'peers', peer FROM recommendations
  UNION ALL SELECT 'recommendations', 'recommended_peer', 'peers', recommended_peer FROM recommendations
  UNION ALL SELECT 'gate_events', 'peer', 'peers', peer FROM gate_events
),
names AS (
  SELECT DISTINCT 'peers' AS parent, nickname AS name FROM peers
  UNION SELECT 'tasks', title FROM tasks
),
broken AS (
  SELECT "table", "column", parent, value, count(*) AS rows
  FROM used u
  WHERE value IS NOT NULL AND NOT EXISTS (SELECT 1 FROM names n WHERE n.parent = u.parent AND n.name = u.value)
  GROUP BY ALL
),
alike AS (
  SELECT parent, regexp_replace(lower(name), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS plain, min(name) AS registered
  FROM names GROUP BY ALL HAVING count(*) = 1
)
SELECT "table", "column", value, registered, rows
FROM broken b
LEFT JOIN alike a ON a.parent = b.parent AND a.plain = regexp_replace(lower(b.value), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')
