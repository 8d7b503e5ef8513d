WITH f AS (SELECT DISTINCT least(peer1, peer2) AS a, greatest(peer1, peer2) AS b FROM friends WHERE peer1 <> peer2),
g AS (SELECT DISTINCT * FROM gate_events WHERE date IS NOT NULL AND time_s IS NOT NULL AND state IN (1, 2)),
n AS (
  SELECT peer, date, time_s AS entry, state, lead(state) OVER w AS next_state, lead(time_s) OVER w AS exit
  FROM g WINDOW w AS (PARTITION BY peer, date ORDER BY time_s, id)
),
v AS (SELECT peer, date, entry, exit FROM n WHERE state = 1 AND next_state = 2 AND exit > entry)
SELECT a AS peer1, b AS peer2, sum(least(x.exit, y.exit) - greatest(x.entry, y.entry))::BIGINT AS seconds_together
FROM f JOIN v x ON x.peer = a JOIN v y ON y.peer = b AND y.date = x.date
WHERE least(x.exit, y.exit) > greatest(x.entry, y.entry)
GROUP BY a, b
