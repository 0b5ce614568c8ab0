SELECT CASE WHEN list_id IS NULL THEN 'site' ELSE 'list' END AS scope, count(*) AS value FROM ban GROUP BY 1
