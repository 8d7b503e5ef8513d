WITH missing AS (
  SELECT DISTINCT r.checking_peer, c.peer AS checked_peer
  FROM reviews r JOIN checks c ON c.id = r.check_id
  WHERE r.state = 'Start' AND r.checking_peer <> c.peer
    AND r.checking_peer IN (SELECT nickname FROM peers) AND c.peer IN (SELECT nickname FROM peers)
    AND NOT EXISTS (SELECT 1 FROM ledger l WHERE l.checking_peer = r.checking_peer AND l.checked_peer = c.peer)
)
SELECT (SELECT coalesce(max(id), 0) FROM ledger) + row_number() OVER (ORDER BY checking_peer, checked_peer) AS id,
  checking_peer, checked_peer, CAST(0 AS BIGINT) AS points_amount
FROM missing
