WITH R AS (
SELECT TIMESTAMP '2026-12-01 00:00:00' AS snapshot_ts, 'domains_total' AS metric, '' AS series, CAST(count(*) AS DOUBLE) AS value
FROM mail_domain
UNION ALL
SELECT TIMESTAMP '2026-12-01 00:00:00' AS snapshot_ts, 'lists_total' AS metric, 'domain="' || replace(replace(replace(coalesce(CAST(mail_host AS VARCHAR), 'None'), '\', '\\'), chr(10), '\n'), '"', '\"') || '"' AS series, CAST(count(*) AS DOUBLE) AS value
FROM mailinglist GROUP BY coalesce(CAST(mail_host AS VARCHAR), 'None')
UNION ALL
SELECT TIMESTAMP '2026-12-01 00:00:00' AS snapshot_ts, 'members_total' AS metric, 'list_id="' || replace(replace(replace(coalesce(CAST(list_id AS VARCHAR), 'None'), '\', '\\'), chr(10), '\n'), '"', '\"') || '"' || ',' || 'role="' || replace(replace(replace(CASE role WHEN 1 THEN 'member' WHEN 2 THEN 'owner' WHEN 3 THEN 'moderator' WHEN 4 THEN 'nonmember' ELSE coalesce(CAST(role AS VARCHAR), 'None') END, '\', '\\'), chr(10), '\n'), '"', '\"') || '"' AS series, CAST(count(*) AS DOUBLE) AS value
FROM membership GROUP BY coalesce(CAST(list_id AS VARCHAR), 'None'), CASE role WHEN 1 THEN 'member' WHEN 2 THEN 'owner' WHEN 3 THEN 'moderator' WHEN 4 THEN 'nonmember' ELSE coalesce(CAST(role AS VARCHAR), 'None') END
UNION ALL
SELECT TIMESTAMP '2026-12-01 00:00:00' AS snapshot_ts, 'users_total' AS metric, '' AS series, CAST(count(*) AS DOUBLE) AS value
FROM mail_user
UNION ALL
SELECT TIMESTAMP '2026-12-01 00:00:00' AS snapshot_ts, 'pending_requests_total' AS metric, 'list_id="' || replace(replace(replace(coalesce(CAST(ml.list_id AS VARCHAR), 'None'), '\', '\\'), chr(10), '\n'), '"', '\"') || '"' || ',' || 'type="' || replace(replace(replace(CASE r.request_type WHEN 1 THEN 'held_message' WHEN 2 THEN 'subscription' WHEN 3 THEN 'unsubscription' ELSE coalesce(CAST(r.request_type AS VARCHAR), 'None') END, '\', '\\'), chr(10), '\n'), '"', '\"') || '"' AS series, CAST(count(*) AS DOUBLE) AS value
FROM list_request r JOIN mailinglist ml ON r.mailing_list_id = ml.id GROUP BY coalesce(CAST(ml.list_id AS VARCHAR), 'None'), CASE r.request_type WHEN 1 THEN 'held_message' WHEN 2 THEN 'subscription' WHEN 3 THEN 'unsubscription' ELSE coalesce(CAST(r.request_type AS VARCHAR), 'None') END
UNION ALL
SELECT TIMESTAMP '2026-12-01 00:00:00' AS snapshot_ts, 'bouncing_members_total' AS metric, 'list_id="' || replace(replace(replace(coalesce(CAST(list_id AS VARCHAR), 'None'), '\', '\\'), chr(10), '\n'), '"', '\"') || '"' AS series, CAST(count(*) AS DOUBLE) AS value
FROM membership WHERE role = 1 AND bounce_score > 0 GROUP BY coalesce(CAST(list_id AS VARCHAR), 'None')
UNION ALL
SELECT TIMESTAMP '2026-12-01 00:00:00' AS snapshot_ts, 'bounce_events_total' AS metric, 'list_id="' || replace(replace(replace(coalesce(CAST(list_id AS VARCHAR), 'None'), '\', '\\'), chr(10), '\n'), '"', '\"') || '"' || ',' || 'processed="' || replace(replace(replace(CASE WHEN processed THEN 'true' ELSE 'false' END, '\', '\\'), chr(10), '\n'), '"', '\"') || '"' AS series, CAST(count(*) AS DOUBLE) AS value
FROM bounceevent GROUP BY coalesce(CAST(list_id AS VARCHAR), 'None'), CASE WHEN processed THEN 'true' ELSE 'false' END
UNION ALL
SELECT TIMESTAMP '2026-12-01 00:00:00' AS snapshot_ts, 'bans_total' AS metric, 'scope="' || replace(replace(replace(CASE WHEN list_id IS NULL THEN 'site' ELSE 'list' END, '\', '\\'), chr(10), '\n'), '"', '\"') || '"' AS series, CAST(count(*) AS DOUBLE) AS value
FROM ban GROUP BY CASE WHEN list_id IS NULL THEN 'site' ELSE 'list' END
UNION ALL
SELECT TIMESTAMP '2026-12-01 00:00:00' AS snapshot_ts, 'header_matches_total' AS metric, 'header="' || replace(replace(replace(coalesce(CAST(header AS VARCHAR), 'None'), '\', '\\'), chr(10), '\n'), '"', '\"') || '"' AS series, CAST(count(*) AS DOUBLE) AS value
FROM headermatch GROUP BY coalesce(CAST(header AS VARCHAR), 'None')
UNION ALL
SELECT TIMESTAMP '2026-12-01 00:00:00' AS snapshot_ts, 'lists_emergency_total' AS metric, '' AS series, CAST(count(*) FILTER (WHERE emergency) AS DOUBLE) AS value
FROM mailinglist
UNION ALL
SELECT TIMESTAMP '2026-12-01 00:00:00' AS snapshot_ts, 'addresses_total' AS metric, '' AS series, CAST(count(*) AS DOUBLE) AS value
FROM address
UNION ALL
SELECT TIMESTAMP '2026-12-01 00:00:00' AS snapshot_ts, 'addresses_verified_total' AS metric, '' AS series, CAST(count(verified_on) AS DOUBLE) AS value
FROM address
UNION ALL
SELECT TIMESTAMP '2026-12-01 00:00:00' AS snapshot_ts, 'pending_tokens_total' AS metric, '' AS series, CAST(count(*) FILTER (WHERE expiration_date > TIMESTAMP '2026-12-01 00:00:00') AS DOUBLE) AS value
FROM pended
UNION ALL
SELECT TIMESTAMP '2026-12-01 00:00:00' AS snapshot_ts, 'pending_tokens_expired_total' AS metric, '' AS series, CAST(count(*) FILTER (WHERE expiration_date <= TIMESTAMP '2026-12-01 00:00:00') AS DOUBLE) AS value
FROM pended
UNION ALL
SELECT TIMESTAMP '2026-12-01 00:00:00' AS snapshot_ts, 'workflow_states_total' AS metric, 'step="' || replace(replace(replace(coalesce(CAST(step AS VARCHAR), 'None'), '\', '\\'), chr(10), '\n'), '"', '\"') || '"' AS series, CAST(count(*) AS DOUBLE) AS value
FROM workflowstate GROUP BY coalesce(CAST(step AS VARCHAR), 'None')
UNION ALL
SELECT TIMESTAMP '2026-12-01 00:00:00' AS snapshot_ts, 'list_last_post_timestamp' AS metric, 'list_id="' || replace(replace(replace(coalesce(CAST(list_id AS VARCHAR), 'None'), '\', '\\'), chr(10), '\n'), '"', '\"') || '"' AS series, CAST(coalesce(epoch_us(last_post_at) / 1e6, 0.0) AS DOUBLE) AS value
FROM mailinglist
UNION ALL
SELECT TIMESTAMP '2026-12-01 00:00:00' AS snapshot_ts, 'list_created_timestamp' AS metric, 'list_id="' || replace(replace(replace(coalesce(CAST(list_id AS VARCHAR), 'None'), '\', '\\'), chr(10), '\n'), '"', '\"') || '"' AS series, CAST(coalesce(epoch_us(created_at) / 1e6, 0.0) AS DOUBLE) AS value
FROM mailinglist
UNION ALL
SELECT TIMESTAMP '2026-12-01 00:00:00' AS snapshot_ts, 'exporter_up' AS metric, '' AS series, 1.0 AS value
)
SELECT metric, 'sample' AS kind,
       metric || CASE WHEN series = '' THEN '' ELSE '{' || series || '}' END || ' ' ||
       CASE WHEN isnan(value) THEN 'NaN'
            WHEN value = 'infinity'::DOUBLE THEN '+Inf'
            WHEN value = '-infinity'::DOUBLE THEN '-Inf'
            WHEN value = 0 THEN '0'
            WHEN value = round(value) THEN printf('%.0f', value)
            ELSE CAST(CAST(value AS DECIMAL(38, 6)) AS VARCHAR) END AS line
FROM R
UNION ALL
SELECT DISTINCT metric, 'type' AS kind, '# TYPE ' || metric || ' gauge' AS line FROM R
