SELECT peer1 AS peer, count(*) AS friends_count
FROM friends WHERE peer1 IN (SELECT nickname FROM peers)
GROUP BY peer1 ORDER BY friends_count DESC, peer LIMIT 10
