WITH T AS (SELECT CAST(t AS TIMESTAMP) AS t FROM range(TIMESTAMP '2012-01-01', TIMESTAMP '2026-09-02', INTERVAL 1 MONTH) r(t))
SELECT t AS snapshot_ts, 'lists_total' AS metric,
       'domain="' || replace(replace(replace(coalesce(mail_host, 'None'), '\', '\\'), chr(10), '\n'), '"', '\"') || '"' AS series,
       CAST(count(*) AS DOUBLE) AS value
FROM T JOIN mailinglist ON created_at <= t GROUP BY ALL
UNION ALL
SELECT t, 'users_total', '', CAST(count(created_on) AS DOUBLE) FROM T LEFT JOIN mail_user ON created_on <= t GROUP BY t
UNION ALL
SELECT t, 'addresses_total', '', CAST(count(registered_on) AS DOUBLE) FROM T LEFT JOIN address ON registered_on <= t GROUP BY t
UNION ALL
SELECT t, 'addresses_verified_total', '', CAST(count(verified_on) AS DOUBLE) FROM T LEFT JOIN address ON verified_on <= t GROUP BY t
