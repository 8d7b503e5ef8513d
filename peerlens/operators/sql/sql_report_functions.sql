SELECT peer FROM gate_events WHERE date = DATE '2026-06-16' GROUP BY peer HAVING count(state) = 2
