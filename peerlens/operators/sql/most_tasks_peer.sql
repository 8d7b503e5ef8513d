WITH counts AS (
  SELECT c.peer, count(*) AS xp FROM xp AS x JOIN checks AS c ON c.id = x.check_id
  WHERE x.xp_amount IS NOT NULL AND c.peer IN (SELECT nickname FROM peers) GROUP BY c.peer)
SELECT peer, xp FROM counts WHERE xp = (SELECT max(xp) FROM counts)
