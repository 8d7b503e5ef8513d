SELECT peer FROM gate_events WHERE state = 1 AND time_s < 43200 GROUP BY peer HAVING count(*) >= 20 ORDER BY peer
