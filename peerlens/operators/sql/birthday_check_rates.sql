WITH r AS (
  SELECT rv.state AS rs, a.state AS ast
  FROM peers AS p
  JOIN checks AS c ON c.peer = p.nickname
  JOIN reviews AS rv ON rv.check_id = c.id
  LEFT JOIN autotests AS a ON a.check_id = c.id
  WHERE (month(p.birthday) = month(c.date) AND day(p.birthday) = day(c.date))
     OR (p.birthday IS NULL AND c.date IS NULL)),
t AS (
  SELECT count(*) FILTER (WHERE rs = 'Success' OR ast = 'Success') AS s,
         count(*) FILTER (WHERE rs = 'Failure' OR ast = 'Failure') AS f
  FROM r),
p AS (SELECT count(*) AS p FROM peers)
SELECT CAST((200 * s + p) // (2 * p) AS BIGINT) AS successful_checks,
       CAST((200 * f + p) // (2 * p) AS BIGINT) AS unsuccessful_checks
FROM t, p
