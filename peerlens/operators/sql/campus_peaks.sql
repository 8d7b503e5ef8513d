WITH g AS (SELECT DISTINCT * FROM gate_events WHERE date IS NOT NULL AND time_s IS NOT NULL AND state IN (1, 2)),
n AS (
  SELECT date, time_s AS entry, state, lead(state) OVER w AS next_state, lead(time_s) OVER w AS exit
  FROM g WINDOW w AS (PARTITION BY peer, date ORDER BY time_s, id)
),
v AS (SELECT date, entry, exit FROM n WHERE state = 1 AND next_state = 2 AND exit > entry),
c AS (
  SELECT e.date, e.entry, count(*) AS people
  FROM (SELECT DISTINCT date, entry FROM v) e JOIN v ON v.date = e.date AND v.entry <= e.entry AND v.exit > e.entry
  GROUP BY e.date, e.entry
)
SELECT DISTINCT ON (date) date, people AS peak, entry AS peak_time_s FROM c ORDER BY date, people DESC, entry
