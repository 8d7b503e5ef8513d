WITH net AS (
  SELECT x.checking_peer AS peer1, x.points_amount - y.points_amount AS amount
  FROM ledger AS x JOIN ledger AS y ON x.checking_peer = y.checked_peer AND x.checked_peer = y.checking_peer)
SELECT peer1, CAST(sum(amount) AS BIGINT) AS sum FROM net GROUP BY peer1 ORDER BY sum DESC NULLS FIRST
