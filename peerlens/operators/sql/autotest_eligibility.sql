SELECT a.check_id, EXISTS (SELECT 1 FROM reviews AS r WHERE r.check_id = a.check_id AND r.state = 'Success') AS eligible
FROM (SELECT DISTINCT check_id FROM autotests) AS a
