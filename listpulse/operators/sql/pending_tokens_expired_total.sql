SELECT count(*) FILTER (WHERE expiration_date <= TIMESTAMP '2026-12-01 00:00:00') AS value FROM pended
