SELECT CAST(row_number() OVER (ORDER BY bouncing DESC, list_id ASC) AS INTEGER) AS rank, list_id, bouncing
FROM (SELECT list_id, count(*) AS bouncing FROM membership WHERE role = 1 AND bounce_score > 0 AND list_id IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 10
