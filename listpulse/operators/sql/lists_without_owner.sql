SELECT DISTINCT ml.id AS list_pk, ml.list_id, coalesce(mo.n, 0) AS moderators
FROM mailinglist ml
LEFT JOIN (SELECT list_id, count(*) AS n FROM membership WHERE role = 3 GROUP BY 1) mo ON mo.list_id = ml.list_id
WHERE NOT EXISTS (SELECT 1 FROM membership m WHERE m.role = 2 AND m.list_id = ml.list_id)
