WITH pb AS (SELECT DISTINCT peer, CASE WHEN regexp_matches(task, '(?s)^CPP._') THEN 'CPP' WHEN regexp_matches(task, '(?s)^C._') THEN 'C' WHEN regexp_matches(task, '(?s)^DO._') THEN 'DO' WHEN regexp_matches(task, '(?s)^A._') THEN 'A' WHEN regexp_matches(task, '(?s)^SQL._') THEN 'SQL' END AS b FROM checks WHERE peer IN (SELECT nickname FROM peers)),
f AS (SELECT peer, bool_or(b = 'A') AS f1, bool_or(b = 'DO') AS f2 FROM pb GROUP BY peer),
s AS (
  SELECT count(*) FILTER (WHERE f1) AS a, count(*) FILTER (WHERE f2) AS b2,
         count(*) FILTER (WHERE f1 AND f2) AS both_, count(*) FILTER (WHERE f1 OR f2) AS any_
  FROM f),
p AS (SELECT count(*) AS p FROM peers)
SELECT CAST((200 * a + p) // (2 * p) AS BIGINT) AS started_block1,
       CAST((200 * b2 + p) // (2 * p) AS BIGINT) AS started_block2,
       CAST((200 * both_ + p) // (2 * p) AS BIGINT) AS started_both_blocks,
       CAST((200 * (p - any_) + p) // (2 * p) AS BIGINT) AS didnt_start_any_block
FROM s, p
