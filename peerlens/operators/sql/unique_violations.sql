SELECT 'checks' AS "table", [peer, task, CAST(date AS VARCHAR)] AS key_values, count(*) AS rows, min(id) AS first_id
FROM checks WHERE peer IS NOT NULL AND task IS NOT NULL AND date IS NOT NULL
GROUP BY peer, task, date HAVING count(*) > 1
UNION ALL
SELECT 'reviews', [CAST(check_id AS VARCHAR), checking_peer, state, CAST(time_s AS VARCHAR)], count(*), min(id)
FROM reviews WHERE check_id IS NOT NULL AND checking_peer IS NOT NULL AND state IS NOT NULL AND time_s IS NOT NULL
GROUP BY check_id, checking_peer, state, time_s HAVING count(*) > 1
UNION ALL
SELECT 'autotests', [CAST(check_id AS VARCHAR), state, CAST(time_s AS VARCHAR)], count(*), min(id)
FROM autotests WHERE check_id IS NOT NULL AND state IS NOT NULL AND time_s IS NOT NULL
GROUP BY check_id, state, time_s HAVING count(*) > 1
UNION ALL
SELECT 'xp', [CAST(check_id AS VARCHAR), CAST(xp_amount AS VARCHAR)], count(*), min(id)
FROM xp WHERE check_id IS NOT NULL AND xp_amount IS NOT NULL
GROUP BY check_id, xp_amount HAVING count(*) > 1
