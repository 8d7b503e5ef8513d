WITH votes AS (
  SELECT f.peer1 AS n, r.recommended_peer AS rec, count(*) AS v
  FROM friends AS f JOIN recommendations AS r ON r.peer = f.peer2
  WHERE r.recommended_peer <> f.peer1 AND f.peer1 IN (SELECT nickname FROM peers)
  GROUP BY 1, 2),
ranked AS (SELECT n, rec, row_number() OVER (PARTITION BY n ORDER BY v DESC, rec) AS rk FROM votes)
SELECT n AS nickname, rec AS recommended_peer FROM ranked WHERE rk = 1
