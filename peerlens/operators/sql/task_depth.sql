WITH RECURSIVE depth(title, prev_count) AS (
  SELECT title, 0 FROM tasks WHERE parent_task IS NULL
  UNION
  SELECT t.title, depth.prev_count + 1
  FROM tasks AS t JOIN depth ON t.parent_task = depth.title AND t.title <> depth.title)
SELECT DISTINCT title, CAST(prev_count AS INTEGER) AS prev_count FROM depth
