SELECT peer FROM gate_events
WHERE state = 1 AND time_s = (SELECT max(time_s) FROM gate_events WHERE state = 1 AND date = DATE '2026-06-16')
