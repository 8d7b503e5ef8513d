WITH b AS (SELECT DISTINCT title FROM tasks WHERE CASE WHEN regexp_matches(title, '(?s)^CPP._') THEN 'CPP' WHEN regexp_matches(title, '(?s)^C._') THEN 'C' WHEN regexp_matches(title, '(?s)^DO._') THEN 'DO' WHEN regexp_matches(title, '(?s)^A._') THEN 'A' WHEN regexp_matches(title, '(?s)^SQL._') THEN 'SQL' END = 'C'),
nb AS (SELECT count(*) AS n FROM b),
awarded AS (
  SELECT c.peer, c.task, c.date FROM checks AS c
  WHERE c.peer IS NOT NULL AND c.task IN (SELECT title FROM b) AND c.id IN (SELECT check_id FROM xp)),
per_task AS (SELECT peer, task, min(date) AS first FROM awarded GROUP BY peer, task),
per_peer AS (
  SELECT peer, count(*) AS n, max(first) AS last, count(*) FILTER (WHERE first IS NULL) AS n_null
  FROM per_task GROUP BY peer)
SELECT peer, CASE WHEN n_null > 0 THEN NULL ELSE last END AS date
FROM per_peer, nb WHERE per_peer.n = nb.n AND nb.n > 0
