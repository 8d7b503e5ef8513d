WITH j AS (
  SELECT c.peer AS checked_peer, c.task, a.check_id, a.time_s, a.id
  FROM autotests AS a JOIN (SELECT DISTINCT id, peer, task FROM checks) AS c ON c.id = a.check_id
  WHERE a.state = 'Start' AND c.peer IS NOT NULL AND c.task IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY checked_peer, task ORDER BY id DESC) AS rk FROM j)
SELECT checked_peer, task, check_id AS found_check_id, time_s AS found_check_time FROM k WHERE rk = 1
