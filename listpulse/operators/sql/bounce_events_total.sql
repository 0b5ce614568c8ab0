SELECT coalesce(CAST(list_id AS VARCHAR), 'None') AS list_id,
       CASE WHEN processed THEN 'true' ELSE 'false' END AS processed, count(*) AS value
FROM bounceevent GROUP BY 1, 2
