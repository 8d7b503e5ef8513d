WITH earned AS (SELECT checking_peer AS peer, sum(points_amount) AS s FROM ledger GROUP BY checking_peer),
     paid AS (SELECT checked_peer AS peer, sum(points_amount) AS s FROM ledger GROUP BY checked_peer)
SELECT earned.peer, CAST(earned.s - paid.s AS BIGINT) AS points_change
FROM earned JOIN paid ON earned.peer = paid.peer
ORDER BY points_change DESC NULLS FIRST
