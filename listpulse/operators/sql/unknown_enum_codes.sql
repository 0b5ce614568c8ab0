SELECT 'role' AS field, coalesce(CAST(role AS VARCHAR), 'None') AS code, count(*) AS n_rows
FROM membership WHERE role IS NULL OR role NOT IN (1, 2, 3, 4) GROUP BY 2
UNION ALL
SELECT 'request_type' AS field, coalesce(CAST(request_type AS VARCHAR), 'None') AS code, count(*) AS n_rows
FROM list_request WHERE request_type IS NULL OR request_type NOT IN (1, 2, 3) GROUP BY 2
