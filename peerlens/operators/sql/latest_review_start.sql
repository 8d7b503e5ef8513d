WITH j AS (
  SELECT c.peer AS checked_peer, r.checking_peer, c.task, r.check_id, r.time_s, r.id
  FROM reviews AS r JOIN (SELECT DISTINCT id, peer, task FROM checks) AS c ON c.id = r.check_id
  WHERE r.state = 'Start' AND c.peer IS NOT NULL AND r.checking_peer IS NOT NULL AND c.task IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY checked_peer, checking_peer, task ORDER BY id DESC) AS rk FROM j)
SELECT checked_peer, checking_peer, task, check_id AS found_check_id, time_s AS found_check_time FROM k WHERE rk = 1
