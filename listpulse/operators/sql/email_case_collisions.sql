SELECT lower(email) AS folded, count(DISTINCT email) AS n_spellings, count(*) AS n_rows
FROM address WHERE email IS NOT NULL GROUP BY 1 HAVING count(DISTINCT email) >= 2
