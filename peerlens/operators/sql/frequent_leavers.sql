SELECT peer FROM gate_events WHERE state = 2 AND date >= DATE '2026-06-13' GROUP BY peer HAVING count(*) > 3 ORDER BY peer
