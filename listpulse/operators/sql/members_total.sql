SELECT coalesce(CAST(list_id AS VARCHAR), 'None') AS list_id,
       CASE role WHEN 1 THEN 'member' WHEN 2 THEN 'owner' WHEN 3 THEN 'moderator'
                 WHEN 4 THEN 'nonmember' ELSE coalesce(CAST(role AS VARCHAR), 'None') END AS role,
       count(*) AS value
FROM membership GROUP BY 1, 2
