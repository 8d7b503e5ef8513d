SELECT x.check_id,
  EXISTS (SELECT 1 FROM reviews AS r WHERE r.check_id = x.check_id AND r.state = 'Success')
    AND (NOT EXISTS (SELECT 1 FROM autotests AS a WHERE a.check_id = x.check_id AND a.state IS NOT NULL AND a.state <> 'Start')
         OR EXISTS (SELECT 1 FROM autotests AS a WHERE a.check_id = x.check_id AND a.state = 'Success')) AS eligible
FROM (SELECT DISTINCT check_id FROM xp) AS x
