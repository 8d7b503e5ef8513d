SELECT id, peer, date, time_s, state FROM gate_events
