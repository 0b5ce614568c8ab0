SELECT coalesce(CAST(list_id AS VARCHAR), 'None') AS list_id, count(*) AS n_unprocessed, min(event_time) AS oldest_event
FROM bounceevent WHERE processed IS NOT TRUE GROUP BY 1
