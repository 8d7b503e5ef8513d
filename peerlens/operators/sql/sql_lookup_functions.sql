WITH c AS (SELECT DISTINCT id, peer, task FROM checks),
r AS (
  SELECT c.peer, r.checking_peer, c.task, r.check_id, r.time_s,
    row_number() OVER (PARTITION BY c.peer, r.checking_peer, c.task ORDER BY r.id DESC) AS n
  FROM reviews r JOIN c ON c.id = r.check_id WHERE r.state = 'Start'
),
a AS (
  SELECT c.peer, c.task, a.check_id, a.time_s, row_number() OVER (PARTITION BY c.peer, c.task ORDER BY a.id DESC) AS n
  FROM autotests a JOIN c ON c.id = a.check_id WHERE a.state = 'Start'
)
SELECT 'review' AS lookup, m.seq, r.check_id AS found_check_id, r.time_s AS found_check_time
FROM review_commands m JOIN r ON r.n = 1 AND (r.peer, r.checking_peer, r.task) = (m.checked_peer, m.checking_peer, m.task)
UNION ALL
SELECT 'autotest', m.seq, a.check_id, a.time_s
FROM autotest_commands m JOIN a ON a.n = 1 AND (a.peer, a.task) = (m.checked_peer, m.task)
