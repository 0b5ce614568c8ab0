SELECT CAST(row_number() OVER (ORDER BY members DESC, list_id ASC) AS INTEGER) AS rank, list_id, members
FROM (SELECT list_id, count(*) AS members FROM membership WHERE role = 1 AND list_id IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 10
