SELECT x.checking_peer AS peer1, x.checked_peer AS peer2, x.points_amount - y.points_amount AS points_amount
FROM ledger AS x
JOIN ledger AS y ON x.checking_peer = y.checked_peer AND x.checked_peer = y.checking_peer
ORDER BY peer1, peer2
