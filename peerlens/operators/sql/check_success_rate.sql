WITH c AS (SELECT count(*) AS c FROM checks), x AS (SELECT count(*) AS x FROM xp)
SELECT CAST((200 * x + c) // (2 * c) AS BIGINT) AS successful_checks,
       CAST(CASE WHEN c - x < 0 THEN -((200 * (x - c) + c) // (2 * c)) ELSE (200 * (c - x) + c) // (2 * c) END AS BIGINT)
         AS unsuccessful_checks
FROM c, x
