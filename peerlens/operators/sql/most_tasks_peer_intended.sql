WITH counts AS (
  SELECT c.peer, count(DISTINCT c.task) AS xp FROM checks AS c
  WHERE c.peer IN (SELECT nickname FROM peers)
    AND c.id IN (SELECT check_id FROM xp WHERE xp_amount IS NOT NULL)
  GROUP BY c.peer)
SELECT peer, xp FROM counts WHERE xp = (SELECT max(xp) FROM counts)
