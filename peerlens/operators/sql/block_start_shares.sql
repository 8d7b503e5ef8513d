WITH pb AS (SELECT DISTINCT peer, CASE WHEN regexp_matches(task, '(?s)^CPP._') THEN 'CPP' WHEN regexp_matches(task, '(?s)^C._') THEN 'C' WHEN regexp_matches(task, '(?s)^DO._') THEN 'DO' WHEN regexp_matches(task, '(?s)^A._') THEN 'A' WHEN regexp_matches(task, '(?s)^SQL._') THEN 'SQL' END AS b FROM checks),
s AS (
  SELECT count(*) FILTER (WHERE b = 'A') AS s1, count(*) FILTER (WHERE b = 'DO') AS s2,
         count(DISTINCT peer) FILTER (WHERE b IN ('A', 'DO')) AS u
  FROM pb),
p AS (SELECT count(*) AS p FROM peers)
SELECT CAST((200 * s1 + p) // (2 * p) AS BIGINT) AS started_block1,
       CAST((200 * s2 + p) // (2 * p) AS BIGINT) AS started_block2,
       CAST((200 * u + p) // (2 * p) AS BIGINT) AS started_both_blocks,
       CAST((200 * (p - u) + p) // (2 * p) AS BIGINT) AS didnt_start_any_block
FROM s, p WHERE s1 > 0 AND s2 > 0
