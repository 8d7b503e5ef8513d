WITH sizes AS (SELECT CASE WHEN regexp_matches(title, '(?s)^CPP._') THEN 'CPP' WHEN regexp_matches(title, '(?s)^C._') THEN 'C' WHEN regexp_matches(title, '(?s)^DO._') THEN 'DO' WHEN regexp_matches(title, '(?s)^A._') THEN 'A' WHEN regexp_matches(title, '(?s)^SQL._') THEN 'SQL' END AS b, count(*) AS size FROM tasks GROUP BY 1),
awards AS (
  SELECT c.peer, CASE WHEN regexp_matches(c.task, '(?s)^CPP._') THEN 'CPP' WHEN regexp_matches(c.task, '(?s)^C._') THEN 'C' WHEN regexp_matches(c.task, '(?s)^DO._') THEN 'DO' WHEN regexp_matches(c.task, '(?s)^A._') THEN 'A' WHEN regexp_matches(c.task, '(?s)^SQL._') THEN 'SQL' END AS b, count(*) AS n
  FROM checks AS c JOIN xp AS x ON x.check_id = c.id GROUP BY 1, 2),
qualified AS (SELECT DISTINCT peer FROM awards WHERE peer IS NOT NULL AND n IN (SELECT size FROM sizes)),
top AS (SELECT date FROM checks ORDER BY date DESC NULLS FIRST LIMIT 1)
SELECT DISTINCT c.peer, c.date
FROM checks AS c
WHERE c.date IS NOT DISTINCT FROM (SELECT date FROM top) AND c.peer IN (SELECT peer FROM qualified)
