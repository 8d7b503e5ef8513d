SELECT 'reviews' AS "table", state AS value, count(*) AS rows FROM reviews
WHERE state IS NOT NULL AND state NOT IN ('Start', 'Success', 'Failure') GROUP BY state
UNION ALL
SELECT 'autotests', state, count(*) FROM autotests
WHERE state IS NOT NULL AND state NOT IN ('Start', 'Success', 'Failure') GROUP BY state
UNION ALL
SELECT 'gate_events', CAST(state AS VARCHAR), count(*) FROM gate_events
WHERE state IS NOT NULL AND state NOT IN (1, 2) GROUP BY state
