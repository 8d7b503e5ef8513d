WITH s AS (
  SELECT r.checking_peer, c.peer AS checked_peer, count(*) AS n
  FROM reviews AS r JOIN (SELECT DISTINCT id, peer FROM checks) AS c ON c.id = r.check_id
  WHERE r.state = 'Start' GROUP BY 1, 2)
SELECT l.id, l.checking_peer, l.checked_peer, CAST(l.points_amount + coalesce(s.n, 0) AS BIGINT) AS points_amount
FROM ledger AS l LEFT JOIN s ON s.checking_peer = l.checking_peer AND s.checked_peer = l.checked_peer
