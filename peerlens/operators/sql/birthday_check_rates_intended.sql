WITH bc AS (
  SELECT p.nickname, c.id FROM peers AS p JOIN checks AS c ON c.peer = p.nickname
  WHERE month(p.birthday) = month(c.date) AND day(p.birthday) = day(c.date)),
fl AS (
  SELECT nickname,
    EXISTS (SELECT 1 FROM reviews AS r WHERE r.check_id = bc.id AND r.state = 'Success') AS r_ok,
    EXISTS (SELECT 1 FROM autotests AS a WHERE a.check_id = bc.id AND a.state IN ('Success', 'Failure')) AS a_verdict,
    EXISTS (SELECT 1 FROM autotests AS a WHERE a.check_id = bc.id AND a.state = 'Success') AS a_ok,
    EXISTS (SELECT 1 FROM reviews AS r WHERE r.check_id = bc.id AND r.state = 'Failure')
      OR EXISTS (SELECT 1 FROM autotests AS a WHERE a.check_id = bc.id AND a.state = 'Failure') AS failed
  FROM bc),
t AS (
  SELECT count(DISTINCT nickname) FILTER (WHERE r_ok AND (NOT a_verdict OR a_ok)) AS s,
         count(DISTINCT nickname) FILTER (WHERE failed) AS f
  FROM fl),
p AS (SELECT count(*) AS p FROM peers)
SELECT CAST((200 * s + p) // (2 * p) AS BIGINT) AS successful_checks,
       CAST((200 * f + p) // (2 * p) AS BIGINT) AS unsuccessful_checks
FROM t, p
