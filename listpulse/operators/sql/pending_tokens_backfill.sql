SELECT CAST(g.d AS DATE) AS day,
       count(*) FILTER (WHERE p.expiration_date > g.d) AS pending,
       count(*) FILTER (WHERE p.expiration_date <= g.d) AS expired
FROM generate_series(TIMESTAMP '2026-11-01 00:00:00', TIMESTAMP '2026-12-31 00:00:00', INTERVAL 1 DAY) AS g(d)
CROSS JOIN pended p
GROUP BY 1
