SELECT coalesce(CAST(m.list_id AS VARCHAR), 'None') AS list_id, count(*) AS n_rows
FROM membership m JOIN address a ON m.address_id = a.id
WHERE m.role = 1 AND a.verified_on IS NULL
GROUP BY 1
