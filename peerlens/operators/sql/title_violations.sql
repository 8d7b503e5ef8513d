WITH f AS (
  SELECT title,
         NOT coalesce(regexp_matches(title, '(?s)^(CPP|C|DO|A|SQL)._'), false) AS bad_title,
         parent_task IS NOT NULL AND NOT regexp_matches(parent_task, '(?s)^(CPP|C|DO|A|SQL)._') AS bad_parent
  FROM tasks)
SELECT title, bad_title, bad_parent FROM f WHERE bad_title OR bad_parent
