SELECT id, checking_peer, checked_peer, CAST(0 AS BIGINT) AS points_amount FROM ledger
