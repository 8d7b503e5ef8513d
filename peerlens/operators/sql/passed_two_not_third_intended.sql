WITH passed AS (SELECT DISTINCT c.peer, c.task FROM checks AS c JOIN xp AS x ON x.check_id = c.id)
SELECT p.nickname AS peers FROM peers AS p
WHERE EXISTS (SELECT 1 FROM passed WHERE peer = p.nickname AND task = 'C1_calc')
  AND EXISTS (SELECT 1 FROM passed WHERE peer = p.nickname AND task = 'C1_ember_viewer')
  AND NOT EXISTS (SELECT 1 FROM passed WHERE peer = p.nickname AND task = 'C2_compass')
