SELECT id, peer, date, time_s, state FROM gate_events WHERE NOT (id BETWEEN 1000 AND 5000) AND id NOT IN (7, 8, 9)
