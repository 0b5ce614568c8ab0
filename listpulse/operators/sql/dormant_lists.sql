SELECT DISTINCT id AS list_pk, list_id, last_post_at,
       CAST(floor((epoch_us(TIMESTAMP '2026-12-01 00:00:00') - epoch_us(last_post_at)) / 86400000000.0) AS INTEGER) AS days_silent
FROM mailinglist
WHERE last_post_at IS NULL OR last_post_at < TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 365 DAY
