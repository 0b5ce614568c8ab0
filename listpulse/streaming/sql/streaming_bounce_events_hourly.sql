SELECT coalesce(CAST(list_id AS VARCHAR), 'None') AS list_id, date_trunc('hour', event_time) AS hour, count(*) AS n_events
FROM bounceevent GROUP BY 1, 2
