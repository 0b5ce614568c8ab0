SELECT email, count(*) AS n_rows, min(id) AS min_id FROM address
WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1
