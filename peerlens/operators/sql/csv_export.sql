SELECT 'title,parent_task,max_xp' AS line
UNION ALL
SELECT CASE WHEN title IS NULL THEN ''
       WHEN title = '' OR contains(title, ',') OR contains(title, '"') OR contains(title, chr(10)) OR contains(title, chr(13))
            OR starts_with(title, ' ') OR ends_with(title, ' ')
       THEN '"' || replace(title, '"', '""') || '"'
       ELSE title END || ',' || CASE WHEN parent_task IS NULL THEN ''
       WHEN parent_task = '' OR contains(parent_task, ',') OR contains(parent_task, '"') OR contains(parent_task, chr(10)) OR contains(parent_task, chr(13))
            OR starts_with(parent_task, ' ') OR ends_with(parent_task, ' ')
       THEN '"' || replace(parent_task, '"', '""') || '"'
       ELSE parent_task END || ',' || coalesce(CAST(max_xp AS VARCHAR), '') FROM tasks
