WITH f AS (
  SELECT peer1 AS a, peer2 AS b FROM friends WHERE peer1 <> peer2 UNION SELECT peer2, peer1 FROM friends WHERE peer1 <> peer2
),
n AS (SELECT a, count(*) AS friends FROM f GROUP BY a),
t AS (SELECT x.a, count(*) AS linked FROM f x JOIN f y ON y.a = x.a AND y.b > x.b JOIN f z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT n.a AS peer, friends, coalesce(linked, 0) AS linked_pairs,
  CASE WHEN friends > 1 THEN coalesce(linked, 0) / (friends * (friends - 1) / 2) END AS closeness
FROM n LEFT JOIN t ON t.a = n.a
