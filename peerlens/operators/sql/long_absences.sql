WITH d AS (SELECT * FROM gate_events WHERE date = DATE '2026-06-15' AND state IN (1, 2) AND time_s IS NOT NULL),
n AS (
  SELECT peer, time_s, state,
         lead(state) OVER (PARTITION BY peer ORDER BY time_s, id) AS next_state,
         lead(time_s) OVER (PARTITION BY peer ORDER BY time_s, id) AS next_time
  FROM d),
visits AS (SELECT peer, time_s AS entry_s, next_time AS exit_s FROM n WHERE state = 1 AND next_state = 2)
SELECT peer AS peers FROM visits GROUP BY peer
HAVING max(exit_s) - min(entry_s) - sum(exit_s - entry_s) > 1200
