SELECT coalesce(CAST(list_id AS VARCHAR), 'None') AS list_id, count(*) AS value
FROM membership WHERE role = 1 AND bounce_score > 0 GROUP BY 1
