WITH c AS (SELECT * FROM checks WHERE peer IN (SELECT nickname FROM peers)),
s AS (SELECT c.peer, c.task FROM c JOIN xp AS x ON x.check_id = c.id),
n AS (SELECT c.peer FROM c WHERE c.task = 'C2_compass' AND NOT EXISTS (SELECT 1 FROM xp AS x WHERE x.check_id = c.id))
SELECT s1.peer AS peers
FROM s AS s1 JOIN s AS s2 ON s1.peer = s2.peer JOIN n ON n.peer = s1.peer
WHERE s1.task = 'C1_calc' AND s2.task = 'C1_ember_viewer'
