SELECT seq, (SELECT coalesce(max(id), 0) FROM reviews) + row_number() OVER (ORDER BY seq) AS id FROM review_commands
