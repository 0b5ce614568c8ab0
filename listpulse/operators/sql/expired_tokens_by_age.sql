SELECT CASE WHEN age <= 6 THEN '0-6d' WHEN age <= 29 THEN '7-29d'
            WHEN age <= 364 THEN '30-364d' ELSE '365d+' END AS bucket, count(*) AS n_tokens
FROM (SELECT floor((epoch_us(TIMESTAMP '2026-12-01 00:00:00') - epoch_us(expiration_date)) / 86400000000.0) AS age
      FROM pended WHERE expiration_date <= TIMESTAMP '2026-12-01 00:00:00')
GROUP BY 1
