WITH sums AS (
  SELECT c.peer, CAST(sum(x.xp_amount) AS BIGINT) AS xp FROM xp AS x JOIN checks AS c ON c.id = x.check_id
  WHERE c.peer IN (SELECT nickname FROM peers) GROUP BY c.peer)
SELECT peer, xp FROM sums WHERE xp = (SELECT max(xp) FROM sums)
